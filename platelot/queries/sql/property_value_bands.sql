WITH analysis AS ${analysis_data}
SELECT * EXCLUDE (row_no) FROM ${value_bands_of_analysis} ORDER BY row_no
