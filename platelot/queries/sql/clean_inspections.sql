SELECT camis, dba, boro, zipcode,
       cuisine_description.trim(' ').lower() AS cuisine_description,
       inspection_date,
       CASE critical_flag WHEN 'Critical' THEN 1 WHEN 'Not Critical' THEN 0 END AS is_critical,
       if(score < 0, NULL, score) AS score,
       grade.trim(' ').upper() AS grade,
       grade_date,
       violation_description.trim(' ').lower() AS violation_description,
       inspection_type.trim(' ').lower() AS inspection_type,
       bbl
FROM (
    SELECT DISTINCT * FROM inspections
    WHERE COLUMNS(['camis', 'dba', 'inspection_date', 'score']) IS NOT NULL
)
