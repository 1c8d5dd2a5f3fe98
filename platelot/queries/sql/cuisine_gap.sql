SELECT upper(first(cuisine ORDER BY avg_score DESC, cuisine)) AS riskiest_cuisine,
       upper(first(cuisine ORDER BY avg_score, cuisine)) AS safest_cuisine,
       max(avg_score) AS riskiest_score, min(avg_score) AS safest_score,
       max(avg_score) - min(avg_score) AS score_gap
FROM ${cuisine_performance}
WHERE avg_score IS NOT NULL
HAVING count(*) > 0
