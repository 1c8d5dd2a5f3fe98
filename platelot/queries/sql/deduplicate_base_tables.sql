SELECT *, rows_before - rows_after AS rows_removed
FROM (
    SELECT 'inspections' AS table_name, count(*) AS rows_before, count(DISTINCT i) AS rows_after
    FROM inspections AS i
    UNION ALL
    SELECT 'tax_lots', count(*), count(DISTINCT l) FROM tax_lots AS l
)
