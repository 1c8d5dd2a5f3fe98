SELECT (25 * floor(building_age_at_inspection / 25))::INT AS age_from,
       count(DISTINCT camis) AS num_restaurants, count(*) AS total_inspections,
       sum(score)::DOUBLE / count(score) AS avg_score,
       count(*) FILTER (is_critical = 1) / count(*) AS critical_rate,
       count(*) FILTER (grade = 'A') / count(*) AS grade_a_rate
FROM ${analysis_data}
GROUP BY ALL
