WITH cleaned AS ${clean_visits} SELECT * FROM ${cleaned_with_buildings}
