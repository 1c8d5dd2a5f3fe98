SELECT ['bcy', 'bc', 'by', 'b', 'cy', 'c', 'y', 'all']
           [1 + grouping(borough, cuisine_description, inspection_year)] AS grouped_by,
       borough, cuisine_description AS cuisine, inspection_year,
       count(DISTINCT camis) AS num_restaurants, count(*) AS total_inspections,
       sum(score)::DOUBLE / count(score) AS avg_score,
       count(*) FILTER (is_critical = 1) / count(*) AS critical_rate
FROM ${analysis_data}
GROUP BY CUBE (borough, cuisine_description, inspection_year)
HAVING count(*) > 0
