-- Every payload with a map of its converted fields, or with the reason for rejecting it.
WITH fields AS (
    SELECT f.*, column_type, column_no,
           CASE WHEN regexp_full_match(content, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(content AS DOUBLE)) THEN content END AS numeral
    FROM ${payload_fields} AS f
    LEFT JOIN ${feed_columns} AS c ON c.feed = f.feed AND c.column_name = f.field_name
), converted AS (
    SELECT *, CASE column_type
        WHEN 'VARCHAR' THEN content
        WHEN 'INTEGER' THEN TRY(round(numeral::DECIMAL(38, 18))::INTEGER)::VARCHAR
        WHEN 'BIGINT' THEN TRY(round(numeral::DECIMAL(38, 18))::BIGINT)::VARCHAR
        WHEN 'DATE' THEN TRY_CAST(
            regexp_extract(content, '^(\d{4}-\d\d-\d\d)(T\d\d:\d\d[\d:.Z+-]*)?$', 1) AS DATE
        )::VARCHAR
        ELSE numeral END AS typed
    FROM fields
), records AS (
    SELECT feed, via, msg_offset, element_no,
           map_from_entries(list((field_name, typed))) AS record,
           arg_min(field_name, column_no) FILTER (content IS NOT NULL AND typed IS NULL)
               AS bad_field,
           string_agg(field_name, ',' ORDER BY column_no)
               FILTER (column_no IS NOT NULL AND content IS NOT NULL AND typed IS NULL)
               AS bad_fields
    FROM converted
    GROUP BY ALL
)
SELECT feed, via, msg_offset, msg_time, value_bytes, record, bad_field, bad_fields,
       CASE WHEN kind IS NULL THEN 'invalid_json'
            WHEN kind <> 'OBJECT' THEN 'not_object'
            WHEN bad_field IS NOT NULL THEN 'bad_field' END AS reason
FROM ${payloads} LEFT JOIN records USING (feed, via, msg_offset, element_no)
