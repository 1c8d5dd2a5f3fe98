SELECT * FROM ${clean_inspections}
QUALIFY row_number() OVER (
    PARTITION BY camis, inspection_date
    ORDER BY grade_date DESC NULLS LAST, is_critical DESC NULLS LAST, dba, boro, zipcode,
             cuisine_description, score, grade, violation_description, inspection_type, bbl
) = 1
