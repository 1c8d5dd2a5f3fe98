WITH cleaned AS ${clean_inspections} SELECT * FROM ${cleaned_with_buildings}
