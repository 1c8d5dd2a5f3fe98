-- Ties go to the lowest inspection row and then the lowest lot row, compared column by column.
SELECT i.*, l.borough, l.zipcode AS lot_zipcode, l.* EXCLUDE (address, zipcode, borough, bbl)
FROM inspections AS i JOIN tax_lots AS l ON l.bbl = i.bbl AND l.assesstot IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dba ORDER BY inspection_date DESC NULLS LAST, i, l) = 1
