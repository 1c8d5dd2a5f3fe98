WITH analysis AS ${analysis_data}
SELECT row_no AS place, cuisine,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(cuisine, '\pL+|\PL+')], '') AS cuisine_label,
       avg_score,
       (avg_score - min(avg_score) OVER ())
           / nullif(max(avg_score) OVER () - min(avg_score) OVER (), 0) AS scaled_score,
       printf('%.1f', avg_score) AS score_label
FROM ${cuisines_of_analysis}
WHERE row_no <= 15 AND avg_score IS NOT NULL
