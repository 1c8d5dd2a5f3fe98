WITH analysis AS ${analysis_data}
SELECT * EXCLUDE (row_no) FROM ${months_of_analysis} ORDER BY row_no
