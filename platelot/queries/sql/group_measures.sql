-- The measures of each "key" in whatever the enclosing statement calls "keyed".
SELECT key,
       count(DISTINCT camis) AS restaurants,
       count(DISTINCT camis) FILTER (is_critical = 1) AS critical_restaurants,
       count(*) AS n,
       sum(score)::DOUBLE / count(score) AS mean,
       quantile_cont(score::DOUBLE, 0.5) AS middle,
       sqrt((count(score) * sum(score::HUGEINT * score) - sum(score) * sum(score))::DOUBLE
            / nullif(count(score) * (count(score) - 1), 0)) AS deviation,
       max(score) - min(score) AS spread,
       count(*) FILTER (is_critical = 1) / count(*) AS critical,
       count(*) FILTER (grade = 'A') / count(*) AS a,
       count(*) FILTER (grade = 'B') / count(*) AS b,
       count(*) FILTER (grade = 'C') / count(*) AS c,
       min(inspection_date) AS first_day,
       max(inspection_date) AS last_day
FROM keyed
WHERE key IS NOT NULL
GROUP BY key
