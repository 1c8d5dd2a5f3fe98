WITH cells AS (
    SELECT 'inspections' AS feed, * FROM (SELECT COLUMNS(*)::VARCHAR FROM inspections)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lots', * FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (if(assesstot = 0, 0, assesstot) AS assesstot,
                                if(comarea = 0, 0, comarea) AS comarea,
                                if(retailarea = 0, 0, retailarea) AS retailarea) FROM tax_lots)
    )
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(content) OVER (PARTITION BY feed, column_name, content) AS copies FROM cells
)
SELECT if(feed = 'lots', 'tax_lots', feed) AS table_name, column_name,
       count(copies) AS num_rows, count(copies) - count(content) AS num_nulls,
       count(DISTINCT content) AS num_distinct, coalesce(max(copies), 0) AS top_count,
       (max(length(content)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM ${feed_columns} LEFT JOIN counted USING (feed, column_name)
GROUP BY ALL
