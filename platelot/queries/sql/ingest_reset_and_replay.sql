WITH sent AS ${ingest_lots}
SELECT 'loaded' AS stage, count(*) AS num_rows, count(DISTINCT bbl) AS num_lots
FROM (FROM tax_lots UNION ALL FROM sent)
UNION ALL
SELECT 'reset', 0, 0
UNION ALL
SELECT 'replayed', count(*), count(DISTINCT bbl) FROM sent
