WITH outcomes AS (
    SELECT 'inspections' AS table_name,
           CASE WHEN row_number() OVER (PARTITION BY i) > 1 THEN 'repeated'
                WHEN camis IS NULL THEN 'no_camis'
                WHEN dba IS NULL THEN 'no_dba'
                WHEN inspection_date IS NULL THEN 'no_date'
                WHEN score IS NULL THEN 'no_score'
                WHEN inspection_date < DATE '2015-01-01' THEN 'before_2015'
                WHEN score < 0 THEN 'kept_blanked'
                ELSE 'kept' END AS outcome
    FROM inspections AS i
    UNION ALL
    SELECT 'tax_lots',
           CASE WHEN row_number() OVER (PARTITION BY l) > 1 THEN 'repeated'
                WHEN bbl IS NULL THEN 'no_bbl'
                WHEN bbl <= 0 THEN 'bad_bbl'
                WHEN assesstot <= 0 OR yearbuilt NOT BETWEEN 1801 AND 2025 THEN 'kept_blanked'
                ELSE 'kept' END
    FROM tax_lots AS l
), listed AS (
    SELECT 'inspections' AS table_name,
           unnest(['repeated', 'no_camis', 'no_dba', 'no_date', 'no_score', 'before_2015',
                   'kept_blanked', 'kept']) AS outcome
    UNION ALL
    SELECT 'tax_lots', unnest(['repeated', 'no_bbl', 'bad_bbl', 'kept_blanked', 'kept'])
)
SELECT table_name, outcome, count(outcomes.outcome) AS num_rows
FROM listed LEFT JOIN outcomes USING (table_name, outcome)
GROUP BY ALL
