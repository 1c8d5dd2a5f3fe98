-- Every response of both feeds, with its elements if its body is one strict JSON array.
WITH bodies AS (
    SELECT 'inspections' AS feed, * FROM inspection_pages
    UNION ALL
    SELECT 'lots', * FROM lot_pages
)
SELECT feed, fetch_id, pull_id, page_offset,
       CASE WHEN TRY(json_type(body)) = 'ARRAY'
             -- DuckDB would let a trailing comma, NaN or Infinity pass.
             AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'),
                                    '(?i),\s*[\]}]|nan|inf')
            THEN json_extract(body, '$[*]') END AS elements
FROM bodies
