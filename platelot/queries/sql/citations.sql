SELECT DISTINCT camis, inspection_date, violation_code
FROM inspections
WHERE camis IS NOT NULL AND inspection_date >= DATE '2015-01-01'
