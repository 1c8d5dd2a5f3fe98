SELECT i.*, l.borough, l.zipcode AS lot_zipcode, l.* EXCLUDE (address, zipcode, borough, bbl)
FROM (SELECT DISTINCT * FROM inspections) AS i
JOIN (SELECT DISTINCT * FROM tax_lots WHERE assesstot IS NOT NULL) AS l ON l.bbl = i.bbl
