SELECT upper(first(borough ORDER BY rate DESC, borough)) AS worst_borough,
       upper(first(borough ORDER BY rate, borough)) AS best_borough,
       max(rate) AS worst_rate, min(rate) AS best_rate,
       100 * max(rate) - 100 * min(rate) AS gap_points
FROM (SELECT borough, critical_violation_rate AS rate FROM ${borough_comparison})
HAVING count(*) > 0
