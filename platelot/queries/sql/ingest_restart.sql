SELECT msg_offset, if(msg_time < TIMESTAMPTZ '2025-11-15 00:00:00+00', 1, 2) AS run_no,
       accepted.* EXCLUDE (via, msg_offset, latitude, longitude)
FROM ${accepted_inspections} AS accepted JOIN inspection_messages USING (msg_offset)
WHERE via = 'topic'
