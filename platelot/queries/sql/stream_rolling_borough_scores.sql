WITH inspections AS ${ingest_inspections}
SELECT boro, inspection_date - days_back::INT AS window_start, count(*) AS num_inspections,
       sum(score)::DOUBLE / count(score) AS avg_score,
       count(*) FILTER (is_critical = 1) / count(*) AS critical_rate
FROM ${clean_inspections}, range(28) AS days(days_back)
WHERE inspection_date >= DATE '2015-01-01' AND boro IS NOT NULL AND isodow(window_start) = 1
GROUP BY ALL
