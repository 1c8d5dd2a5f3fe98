WITH marked AS (
    SELECT bbl, msg_offset, assesstot,
           row_number() OVER sent = 1 OR assesstot IS DISTINCT FROM lag(assesstot) OVER sent
               AS starts_version
    FROM ${accepted_lots}
    WHERE via = 'topic' AND bbl > 0
    WINDOW sent AS (PARTITION BY bbl ORDER BY msg_offset)
), numbered AS (
    SELECT *, (count_if(starts_version) OVER (PARTITION BY bbl ORDER BY msg_offset))::INT
              AS version_no
    FROM marked
)
SELECT bbl, version_no, assesstot, min(msg_offset) AS from_offset,
       lead(min(msg_offset)) OVER (PARTITION BY bbl ORDER BY version_no) AS to_offset,
       count(*) AS num_messages
FROM numbered
GROUP BY bbl, version_no, assesstot
