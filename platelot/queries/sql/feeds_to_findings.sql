WITH inspections AS MATERIALIZED ${load_inspections_from_feed},
tax_lots AS MATERIALIZED ${load_lots_from_feed}
SELECT * FROM ${key_findings}
