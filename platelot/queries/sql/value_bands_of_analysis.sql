WITH keyed AS (
    SELECT (SELECT max(band_no) FROM ${value_bands} WHERE lowest_value <= property_value) AS key, *
    FROM analysis
)
SELECT row_number() OVER (ORDER BY key)::INT AS row_no,
       property_value_range, restaurants AS num_restaurants, n AS total_inspections,
       mean AS avg_score, critical AS critical_rate, a AS grade_a_rate,
       deviation AS score_volatility
FROM ${group_measures} JOIN ${value_bands} ON band_no = key
