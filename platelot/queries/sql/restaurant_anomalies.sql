WITH analysis AS ${analysis_data}
SELECT * EXCLUDE (row_no) FROM ${anomalies_of_analysis} ORDER BY row_no
