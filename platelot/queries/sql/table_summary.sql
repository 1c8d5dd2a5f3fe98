SELECT table_name, rows_after AS num_rows FROM ${deduplicate_base_tables}
UNION ALL SELECT 'restaurant_lots', count(*) FROM ${prepare_restaurant_lots}
UNION ALL SELECT 'clean_inspections', count(*) FROM ${clean_inspections}
UNION ALL SELECT 'clean_lots', count(*) FROM ${clean_lots}
UNION ALL SELECT 'analysis_data', count(*) FROM ${analysis_data}
