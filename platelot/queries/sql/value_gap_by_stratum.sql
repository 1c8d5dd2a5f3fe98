WITH ends AS (
    SELECT borough, cuisine_description AS cuisine, property_value >= 5000000 AS is_high,
           count(*) AS n, count(DISTINCT camis) AS restaurants, sum(score)::DOUBLE / n AS mean
    FROM ${analysis_data}
    WHERE score IS NOT NULL AND (property_value < 100000 OR property_value >= 5000000)
    GROUP BY borough, cuisine, is_high
)
SELECT borough, cuisine, low.n AS low_rows, high.n AS high_rows,
       low.restaurants AS low_restaurants, high.restaurants AS high_restaurants,
       low.mean AS low_avg_score, high.mean AS high_avg_score, low.mean - high.mean AS score_gap
FROM ends AS low JOIN ends AS high USING (borough, cuisine)
WHERE high.is_high AND NOT low.is_high
