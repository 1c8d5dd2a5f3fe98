SELECT 'cuisine' AS report, row_no, cuisine AS label, total_inspections AS row_count, avg_score,
       critical_violation_rate AS critical_rate
FROM ${cuisines_of_analysis}
UNION ALL
SELECT 'borough', row_no, borough, total_inspections, avg_score, critical_violation_rate
FROM ${boroughs_of_analysis}
UNION ALL
SELECT 'temporal', row_no, printf('%04d-%02d', inspection_year, inspection_month), num_inspections,
       avg_score, critical_rate
FROM ${months_of_analysis}
UNION ALL
SELECT 'anomalies', row_no, camis, num_inspections, avg_score, critical_rate
FROM ${anomalies_of_analysis}
UNION ALL
SELECT 'property', row_no, property_value_range, total_inspections, avg_score, critical_rate
FROM ${value_bands_of_analysis}
UNION ALL
SELECT 'violations', row_no, violation_category, frequency, NULL, is_critical_rate
FROM ${violations_of_analysis}
