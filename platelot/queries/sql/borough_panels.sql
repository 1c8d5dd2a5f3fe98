SELECT borough,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(borough, '\pL+|\PL+')], '') AS borough_label,
       avg_score,
       (avg_score - min(avg_score) OVER ())
           / nullif(max(avg_score) OVER () - min(avg_score) OVER (), 0) AS scaled_score,
       100 * critical_violation_rate AS critical_pct,
       grade_a_pct, grade_b_pct, grade_c_pct, num_restaurants,
       row_number() OVER (ORDER BY avg_score NULLS LAST, borough)::INT AS score_place,
       row_number() OVER (ORDER BY critical_violation_rate DESC, borough)::INT AS critical_place,
       row_number() OVER (ORDER BY num_restaurants DESC, borough)::INT AS size_place
FROM ${borough_comparison}
