WITH analysis AS ${analysis_data} SELECT * FROM ${profiles_of_analysis}
