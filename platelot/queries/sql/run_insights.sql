WITH points AS (
    SELECT 'cuisine' AS chart, cuisine_label AS label,
           'avg_score' AS series, avg_score AS point_value, place AS position
    FROM ${worst_cuisines}
    UNION ALL
    SELECT 'borough', borough_label,
           unnest(['avg_score', 'critical_pct', 'grade_a_pct', 'grade_b_pct', 'grade_c_pct',
                   'num_restaurants']),
           unnest([avg_score, critical_pct, grade_a_pct, grade_b_pct, grade_c_pct,
                   num_restaurants]),
           unnest([score_place, critical_place, critical_place, critical_place, critical_place,
                   size_place])
    FROM ${borough_panels}
    UNION ALL
    SELECT 'temporal', inspection_year::VARCHAR,
           unnest(['avg_score', 'critical_pct']), unnest([avg_score, critical_pct]), inspection_year
    FROM ${yearly_trends}
    UNION ALL
    SELECT 'property', property_value_range,
           unnest(['avg_score', 'critical_pct']), unnest([avg_score, critical_pct]), band_no
    FROM ${value_band_panels}
    UNION ALL
    SELECT 'violations', violation_category, 'frequency', frequency, place FROM ${top_violations}
)
SELECT chart, series, row_number() OVER (PARTITION BY chart, series ORDER BY position)::INT
       AS point_no, label, point_value
FROM points
