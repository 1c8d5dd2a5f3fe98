SELECT feed AS topic, msg_offset,
       CASE WHEN reason = 'bad_field' THEN 'replayed' ELSE 'still_quarantined' END AS outcome,
       bad_fields AS blanked_fields,
       CASE WHEN feed = 'inspections' THEN record['camis'] END AS camis,
       CASE WHEN feed = 'inspections' THEN record['inspection_date']::DATE END AS inspection_date,
       CASE WHEN feed = 'inspections' THEN record['score']::INTEGER END AS score,
       CASE WHEN feed = 'lots' THEN record['assesstot']::DOUBLE END AS assesstot,
       record['bbl']::BIGINT AS bbl
FROM ${decoded_payloads}
WHERE via = 'topic' AND reason IS NOT NULL
