SELECT * EXCLUDE (via, msg_offset, latitude, longitude) FROM ${accepted_lots} WHERE via = 'topic'
