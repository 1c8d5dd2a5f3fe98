-- The top-level fields of every payload that is an object; of a repeated name, the last.
SELECT feed, via, msg_offset, element_no, field.key AS field_name, field.type AS kind,
       field.value ->> '$' AS content
FROM (SELECT * FROM ${payloads} WHERE kind = 'OBJECT') AS objects, json_each(payload) AS field
QUALIFY field.id = max(field.id) OVER (PARTITION BY feed, via, msg_offset, element_no, field.key)
