WITH analysis AS ${analysis_data}
SELECT * EXCLUDE (row_no) FROM ${violations_of_analysis} ORDER BY row_no
