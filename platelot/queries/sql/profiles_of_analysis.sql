WITH keyed AS (
    SELECT [camis, restaurant_name, borough, cuisine_description] AS key, * FROM analysis
)
SELECT key[1] AS camis, key[2] AS restaurant_name, key[3] AS borough, key[4] AS cuisine_description,
       n AS num_inspections, mean AS avg_score, deviation AS score_std_dev, spread AS score_range,
       critical AS critical_rate, first_day AS first_inspection, last_day AS last_inspection,
       CASE WHEN deviation > 10 THEN 'High Score Volatility'
            WHEN critical > 0.5 THEN 'Frequent Critical Violations'
            WHEN mean > 50 THEN 'Consistently Poor Scores'
            WHEN spread > 40 THEN 'Extreme Score Swings'
            ELSE 'Normal' END AS anomaly_type
FROM ${group_measures}
WHERE n >= 5
