WITH before_refresh AS ${monthly_trends},
everything AS (FROM inspections UNION ALL FROM ${ingest_inspections}),
after_refresh AS (WITH inspections AS (FROM everything) FROM ${monthly_trends})
SELECT a.*, a.num_inspections - coalesce(b.num_inspections, 0) AS rows_added
FROM after_refresh AS a LEFT JOIN before_refresh AS b USING (inspection_year, inspection_month)
