WITH keyed AS (SELECT [inspection_year, inspection_month] AS key, * FROM analysis)
SELECT row_number() OVER (ORDER BY key)::INT AS row_no,
       key[1] AS inspection_year, key[2] AS inspection_month, n AS num_inspections,
       mean AS avg_score, critical AS critical_rate, restaurants AS num_restaurants_inspected
FROM ${group_measures}
