WITH dated AS (SELECT *, (inspection_date - DATE '1970-01-01')::HUGEINT AS x FROM ${scored_visits})
SELECT zipcode, count(*) AS num_visits, count(DISTINCT camis) AS num_restaurants,
       sum(score)::DOUBLE / count(*) AS avg_score,
       365 * ((count(*) * sum(x * score) - sum(x) * sum(score))::DOUBLE
              / (count(*) * sum(x * x) - sum(x) * sum(x))::DOUBLE) AS points_per_year,
       if(points_per_year < 0, 'IMPROVING', 'DECLINING') AS trend
FROM dated
WHERE zipcode IS NOT NULL
GROUP BY zipcode
HAVING count(*) >= 5 AND min(x) < max(x)
