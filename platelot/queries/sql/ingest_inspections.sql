SELECT * EXCLUDE (via, msg_offset, latitude, longitude)
FROM ${accepted_inspections}
WHERE via = 'topic'
