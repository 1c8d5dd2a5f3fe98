WITH keyed AS (SELECT borough AS key, * FROM analysis)
SELECT row_number() OVER (ORDER BY critical DESC, key)::INT AS row_no,
       key AS borough, restaurants AS num_restaurants, n AS total_inspections, mean AS avg_score,
       middle AS median_score, critical AS critical_violation_rate, a AS grade_a_pct,
       b AS grade_b_pct, c AS grade_c_pct,
       critical_restaurants AS restaurants_with_critical_violations
FROM ${group_measures}
