SELECT f.feed AS topic, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS num_messages, min(msg_offset) AS first_offset,
       column_name IS NOT NULL AS is_column
FROM ${payload_fields} AS f
LEFT JOIN ${feed_columns} AS c ON c.feed = f.feed AND c.column_name = f.field_name
WHERE via = 'topic'
GROUP BY ALL
