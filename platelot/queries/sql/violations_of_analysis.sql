WITH keyed AS (SELECT violation_description AS key, * FROM analysis)
SELECT row_number() OVER (ORDER BY n DESC, key)::INT AS row_no,
       left(key, 100) AS violation_category, n AS frequency, restaurants AS restaurants_affected,
       critical AS is_critical_rate
FROM ${group_measures}
QUALIFY row_no <= 30
