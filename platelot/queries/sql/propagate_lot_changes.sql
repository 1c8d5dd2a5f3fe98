WITH upserted AS (
    SELECT * EXCLUDE (change_type) FROM ${upsert_lots}
), sides AS (
    SELECT *, false AS is_after FROM ${analysis_data}
    UNION ALL
    SELECT *, true FROM (WITH tax_lots AS (FROM upserted) FROM ${analysis_data})
)
SELECT * EXCLUDE (is_after),
       count(*) FILTER (NOT is_after) AS copies_before,
       count(*) FILTER (is_after) AS copies_after
FROM sides
GROUP BY ALL
HAVING copies_before <> copies_after
