WITH analysis AS ${analysis_data_by_visit} SELECT * FROM ${report_rows_of_analysis}
