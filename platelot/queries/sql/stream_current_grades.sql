SELECT camis, dba, inspection_date, grade.trim(' ').upper() AS grade, grade_date, score, msg_offset
FROM ${accepted_inspections}
WHERE via = 'topic' AND camis IS NOT NULL AND inspection_date IS NOT NULL AND grade IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY camis ORDER BY inspection_date DESC, grade_date DESC NULLS LAST, msg_offset DESC
) = 1
