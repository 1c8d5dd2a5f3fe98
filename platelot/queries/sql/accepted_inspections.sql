SELECT via, msg_offset,
       record['latitude']::DOUBLE AS latitude,
       record['longitude']::DOUBLE AS longitude,
       record['camis'] AS camis,
       record['dba'] AS dba,
       record['boro'] AS boro,
       record['zipcode'] AS zipcode,
       record['cuisine_description'] AS cuisine_description,
       record['inspection_date']::DATE AS inspection_date,
       record['critical_flag'] AS critical_flag,
       record['score']::INTEGER AS score,
       record['grade'] AS grade,
       record['grade_date']::DATE AS grade_date,
       record['violation_code'] AS violation_code,
       record['violation_description'] AS violation_description,
       record['inspection_type'] AS inspection_type,
       record['bbl']::BIGINT AS bbl
FROM ${decoded_payloads}
WHERE feed = 'inspections' AND reason IS NULL
