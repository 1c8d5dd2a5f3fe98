WITH latest AS (
    SELECT * EXCLUDE (via, msg_offset, latitude, longitude) FROM ${accepted_lots}
    WHERE via = 'topic' AND bbl > 0
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY bbl)
)
SELECT *, if(bbl IN (SELECT bbl FROM tax_lots), 'replaced', 'inserted') AS change_type FROM latest
UNION ALL
SELECT DISTINCT *, 'kept' FROM tax_lots ANTI JOIN latest USING (bbl) WHERE bbl > 0
