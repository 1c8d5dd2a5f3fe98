SELECT DISTINCT * FROM ${ingest_inspections}
