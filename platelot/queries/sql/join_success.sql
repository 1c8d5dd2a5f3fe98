SELECT 'restaurant_lots' AS table_name, count(assesstot) AS assessed_rows, count(*) AS num_rows
FROM ${prepare_restaurant_lots}
UNION ALL
SELECT 'analysis_data', count(property_value), count(*) FROM ${analysis_data}
