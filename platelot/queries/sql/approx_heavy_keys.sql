SELECT column_name, key_value, count(*) AS approx_rows
FROM (SELECT bbl::VARCHAR AS bbl, dba FROM inspections)
UNPIVOT (key_value FOR column_name IN (bbl, dba))
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM inspections)
