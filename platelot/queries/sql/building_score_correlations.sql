WITH traits AS (
    SELECT unnest(['property_value', 'year_built', 'retailarea', 'building_age_at_inspection'])
           AS trait
), ranked AS (
    SELECT trait, x, score,
           rank() OVER (PARTITION BY trait ORDER BY x)
               + (count(*) OVER (PARTITION BY trait, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY trait ORDER BY score)
               + (count(*) OVER (PARTITION BY trait, score) - 1) / 2 AS score_rank
    FROM ${analysis_data}
    UNPIVOT (x FOR trait IN (property_value, year_built, retailarea, building_age_at_inspection))
    WHERE isfinite(x) AND score IS NOT NULL
)
SELECT trait, count(x) AS num_rows,
       if(min(x) < max(x) AND min(score) < max(score), corr(x, score), NULL) AS pearson,
       if(pearson IS NOT NULL, corr(x_rank, score_rank), NULL) AS spearman
FROM traits LEFT JOIN ranked USING (trait)
GROUP BY trait
