WITH pairs AS (
    SELECT *, ['A (0-13)', 'B (14-27)', 'C (28+)'] AS categories,
           categories[1 + least(previous_score // 14, 2)] AS from_category,
           categories[1 + least(score // 14, 2)] AS to_category
    FROM ${visit_changes}
)
SELECT from_category, to_category, count(*) AS num_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS from_share,
       sum(score_change)::DOUBLE / count(*) AS avg_score_change,
       median(days_between::DOUBLE) AS median_days
FROM pairs
GROUP BY from_category, to_category
