SELECT feed AS topic, msg_offset, reason, bad_field, value_bytes
FROM ${decoded_payloads}
WHERE via = 'topic' AND reason IS NOT NULL
