SELECT * REPLACE (
    nullif(camis, '') AS camis,
    nullif(restaurant_name, '') AS restaurant_name,
    nullif(borough, '') AS borough,
    nullif(zipcode, '') AS zipcode,
    nullif(cuisine_description, '') AS cuisine_description,
    nullif(grade, '') AS grade,
    nullif(inspection_type, '') AS inspection_type,
    nullif(violation_description, '') AS violation_description
)
FROM ${analysis_data}
