SELECT DISTINCT *, 'stored' AS origin FROM inspections
UNION ALL
SELECT *, 'new' FROM (FROM ${ingest_inspections} EXCEPT FROM inspections)
