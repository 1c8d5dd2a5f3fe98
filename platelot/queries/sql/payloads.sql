-- Every message of both topics and every record of both paged feeds, with its JSON type.
WITH delivered AS (
    SELECT 'inspections' AS feed, 'topic' AS via, msg_offset, 0 AS element_no, msg_time,
           octet_length(msg_value) AS value_bytes, TRY(decode(msg_value)) AS payload
    FROM inspection_messages
    UNION ALL
    SELECT 'lots', 'topic', msg_offset, 0, msg_time, octet_length(msg_value),
           TRY(decode(msg_value))
    FROM lot_messages
    UNION ALL
    SELECT feed, 'pages', fetch_id, generate_subscripts(elements, 1), NULL, NULL,
           unnest(elements)::VARCHAR
    FROM ${responses}
)
SELECT *,
       CASE WHEN NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                                    '(?i),\s*[\]}]|nan|inf')
            THEN TRY(json_type(payload)) END AS kind
FROM delivered
