WITH tax_lots AS (FROM main.tax_lots LIMIT 0)
SELECT * FROM ${restaurant_profiles} WHERE anomaly_type <> 'Normal'
