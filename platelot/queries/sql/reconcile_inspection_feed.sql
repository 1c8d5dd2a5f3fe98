WITH landed AS (
    SELECT DISTINCT * FROM inspections
), fetched AS (
    SELECT DISTINCT * FROM ${load_inspections_from_feed}
), sides AS (
    SELECT 'table' AS side, * FROM landed
    UNION ALL SELECT 'feed', * FROM fetched
    UNION ALL SELECT 'shared', * FROM (FROM landed INTERSECT FROM fetched)
), one_sided AS (
    SELECT DISTINCT camis, inspection_date, column_name, column_no
    FROM (SELECT side, camis, inspection_date, to_json(sides) AS fields FROM sides), ${feed_columns}
    WHERE feed = 'inspections' AND side <> 'shared'
    GROUP BY camis, inspection_date, column_name, column_no, fields ->> column_name
    HAVING min(side) = max(side)
), counted AS (
    SELECT camis, inspection_date,
           count(*) FILTER (side = 'table') AS table_rows,
           count(*) FILTER (side = 'feed') AS feed_rows,
           count(*) FILTER (side = 'shared') AS shared_rows
    FROM sides
    GROUP BY ALL
)
SELECT camis, inspection_date,
       CASE WHEN feed_rows = 0 THEN 'table_only'
            WHEN table_rows = 0 THEN 'feed_only'
            WHEN table_rows = shared_rows AND feed_rows = shared_rows THEN 'same'
            ELSE 'changed' END AS status,
       table_rows, feed_rows, shared_rows,
       CASE WHEN status = 'changed' THEN (
           SELECT coalesce(string_agg(column_name, ',' ORDER BY column_no), '') FROM one_sided AS o
           WHERE o.camis IS NOT DISTINCT FROM c.camis
             AND o.inspection_date IS NOT DISTINCT FROM c.inspection_date
       ) END AS changed_columns
FROM counted AS c
