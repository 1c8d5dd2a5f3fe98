-- The columns of the table that each feed decodes to.
SELECT 'inspections' AS feed, column_name, column_type, row_number() OVER () AS column_no
FROM (DESCRIBE SELECT * FROM main.inspections)
UNION ALL
SELECT 'lots', column_name, column_type, row_number() OVER ()
FROM (DESCRIBE SELECT * FROM main.tax_lots)
