SELECT i.msg_offset AS inspection_offset, l.msg_offset AS lot_offset, bbl, camis, inspection_date,
       score, assesstot, yearbuilt
FROM ${accepted_inspections} AS i JOIN ${accepted_lots} AS l USING (via, bbl)
WHERE via = 'topic' AND bbl > 0 AND assesstot IS NOT NULL
