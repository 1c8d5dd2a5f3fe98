WITH months AS (
    SELECT last_day(first_day) AS month_end
    FROM range(DATE '2015-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS calendar(first_day)
), held AS (
    SELECT month_end, boro, grade
    FROM ${clean_visits} JOIN months ON greatest(inspection_date, grade_date) <= month_end
    WHERE inspection_date >= DATE '2015-01-01' AND grade IN ('A', 'B', 'C')
    QUALIFY inspection_date = max(inspection_date) OVER (PARTITION BY camis, month_end)
)
SELECT month_end, boro, grade, count(*) AS num_restaurants,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, boro) AS borough_share
FROM held
GROUP BY month_end, boro, grade
