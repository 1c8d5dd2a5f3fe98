SELECT bbl, camis, count(*) OVER lot AS lot_restaurants, count(*) AS num_visits,
       sum(score)::DOUBLE / count(*) AS avg_score,
       (sum(sum(score)) OVER lot - sum(score))::DOUBLE / (sum(count(*)) OVER lot - count(*))
           AS neighbor_avg_score,
       rank() OVER (lot ORDER BY avg_score DESC) AS place
FROM ${scored_visits}
WHERE bbl > 0
GROUP BY bbl, camis
WINDOW lot AS (PARTITION BY bbl)
QUALIFY lot_restaurants > 1
