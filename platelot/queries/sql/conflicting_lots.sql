WITH analysed AS (
    SELECT bbl, count(*) AS n FROM ${clean_inspections}
    WHERE inspection_date >= DATE '2015-01-01'
    GROUP BY bbl
)
SELECT bbl, count(*) AS num_versions, min(assesstot) AS min_value, max(assesstot) AS max_value,
       coalesce(max(n), 0) AS inspection_rows, inspection_rows * (num_versions - 1) AS extra_rows
FROM ${clean_lots} LEFT JOIN analysed USING (bbl)
GROUP BY bbl
HAVING count(*) > 1
