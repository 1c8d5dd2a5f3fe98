WITH analysis AS ${analysis_data}
SELECT row_no AS place, violation_category, frequency, restaurants_affected,
       format('{:,} violations{}({} restaurants)', frequency, chr(10), restaurants_affected)
           AS count_label
FROM ${violations_of_analysis}
WHERE row_no <= 10
