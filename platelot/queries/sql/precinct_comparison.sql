SELECT borough, policeprct, count(DISTINCT camis) AS num_restaurants, count(*) AS total_inspections,
       sum(score)::DOUBLE / count(score) AS avg_score,
       count(*) FILTER (is_critical = 1) / count(*) AS critical_rate,
       (list_sort(list(property_value))[(count(property_value) + 1) // 2]
        + list_sort(list(property_value))[count(property_value) // 2 + 1]) / 2
           AS median_property_value,
       (sum(sum(score)) OVER in_borough)::DOUBLE / sum(count(score)) OVER in_borough
           AS borough_avg_score,
       CASE WHEN avg_score IS NOT NULL
            THEN rank() OVER (in_borough ORDER BY avg_score DESC NULLS LAST)::INT END AS place
FROM ${analysis_data}
WHERE borough IS NOT NULL AND policeprct IS NOT NULL
GROUP BY borough, policeprct
WINDOW in_borough AS (PARTITION BY borough)
