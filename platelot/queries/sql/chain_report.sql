WITH named AS (
    SELECT dba.trim(' ').lower() AS chain_name, camis, boro, score,
           (sum(score) OVER branch)::DOUBLE / count(*) OVER branch AS branch_score
    FROM ${scored_visits}
    WINDOW branch AS (PARTITION BY chain_name, camis)
)
SELECT chain_name, count(DISTINCT camis) AS num_restaurants, count(DISTINCT boro) AS num_boroughs,
       count(*) AS num_visits, sum(score)::DOUBLE / count(*) AS avg_score,
       min(branch_score) AS best_branch_score, max(branch_score) AS worst_branch_score,
       first(camis ORDER BY branch_score DESC, camis) AS worst_camis
FROM named
WHERE chain_name <> ''
GROUP BY chain_name
HAVING num_restaurants > 1
