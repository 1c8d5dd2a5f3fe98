-- This and the other *_of_analysis statements read whatever the enclosing one calls "analysis".
WITH keyed AS (SELECT cuisine_description AS key, * FROM analysis)
SELECT row_number() OVER (ORDER BY mean DESC NULLS LAST, key)::INT AS row_no,
       key AS cuisine, restaurants AS num_restaurants, n AS total_inspections, mean AS avg_score,
       critical AS critical_violation_rate, a AS grade_a_rate, b AS grade_b_rate,
       c AS grade_c_rate, deviation AS score_std_dev
FROM ${group_measures}
WHERE restaurants >= 20
