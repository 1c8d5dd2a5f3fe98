WITH years AS (
    SELECT inspection_year,
           sum(m.avg_score ORDER BY m.avg_score) / count(m.avg_score) AS avg_score,
           sum(m.avg_score * m.num_inspections ORDER BY m.avg_score * m.num_inspections)
               / sum(m.num_inspections) FILTER (m.avg_score IS NOT NULL) AS weighted_avg_score,
           100 * (sum(critical_rate ORDER BY critical_rate) / count(*)) AS critical_pct,
           sum(m.num_inspections)::BIGINT AS num_inspections
    FROM ${monthly_trends} AS m
    GROUP BY ALL
)
SELECT *, if(last_value(avg_score) OVER all_years < first_value(avg_score) OVER all_years,
             'IMPROVING', 'DECLINING') AS trend
FROM years
WINDOW all_years AS (
    ORDER BY inspection_year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
