WITH inspections AS ${ingest_inspections},
tax_lots AS (FROM main.tax_lots LIMIT 0)
SELECT * FROM ${monthly_trends}
