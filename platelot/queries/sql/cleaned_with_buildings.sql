-- The analysis table of whatever the enclosing statement calls "cleaned".
SELECT camis, dba AS restaurant_name, boro AS borough, zipcode, cuisine_description,
       property_value, year_built, retailarea, policeprct, inspection_date, is_critical, score,
       grade, grade_date, inspection_type,
       extract(year FROM inspection_date) AS inspection_year,
       extract(month FROM inspection_date) AS inspection_month,
       violation_description,
       CASE WHEN score IS NULL THEN 'UNKNOWN'
            WHEN score < 14 THEN 'A (0-13)'
            WHEN score < 28 THEN 'B (14-27)'
            ELSE 'C (28+)' END AS score_category,
       (greatest(inspection_date, built_on) - built_on) / 365 AS building_age_at_inspection
FROM cleaned
LEFT JOIN (
    SELECT bbl, assesstot AS property_value, yearbuilt AS year_built, retailarea, policeprct,
           make_date(yearbuilt, 1, 1) AS built_on
    FROM ${clean_lots}
) USING (bbl)
WHERE inspection_date >= DATE '2015-01-01'
