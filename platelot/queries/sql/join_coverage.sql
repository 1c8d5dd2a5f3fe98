WITH outcomes AS (
    SELECT boro, camis,
           CASE WHEN bbl IS NULL THEN 'no_bbl'
                WHEN bbl IN (SELECT bbl FROM tax_lots WHERE assesstot IS NOT NULL) THEN 'joined'
                WHEN bbl IN (SELECT bbl FROM tax_lots) THEN 'no_value'
                ELSE 'no_lot' END AS outcome
    FROM (SELECT DISTINCT * FROM inspections)
)
SELECT boro, outcome, count(*) AS num_rows, count(DISTINCT camis) AS num_restaurants,
       count(*) / sum(count(*)) OVER (PARTITION BY boro) AS row_share
FROM outcomes
GROUP BY boro, outcome
