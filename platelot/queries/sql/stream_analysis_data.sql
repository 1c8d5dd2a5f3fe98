WITH inspections AS ${ingest_inspections} SELECT * FROM ${analysis_data}
