SELECT * REPLACE (
    address.trim(' ').lower() AS address,
    borough.trim(' ').lower() AS borough,
    if(assesstot <= 0, NULL, assesstot) AS assesstot,
    if(yearbuilt BETWEEN 1801 AND 2025, yearbuilt, NULL) AS yearbuilt
)
FROM (SELECT DISTINCT * FROM tax_lots WHERE bbl > 0)
