WITH located AS (
    SELECT * FROM (
        SELECT true AS is_lot, bbl::VARCHAR AS id, via, msg_offset, bbl, latitude, longitude
        FROM ${accepted_lots} WHERE bbl > 0
        UNION ALL
        SELECT false, camis, via, msg_offset, bbl, latitude, longitude
        FROM ${accepted_inspections} WHERE camis IS NOT NULL
    )
    WHERE via = 'topic' AND latitude <> 0 AND longitude <> 0
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY is_lot, id)
), nearest AS (
    SELECT r.id, l.bbl AS nearest_bbl,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(l.latitude - r.latitude) / 2) ^ 2
               + cos(radians(r.latitude)) * cos(radians(l.latitude))
                 * sin(radians(l.longitude - r.longitude) / 2) ^ 2))) AS distance_m
    FROM located AS r, located AS l
    WHERE NOT r.is_lot AND l.is_lot AND abs(l.latitude - r.latitude) < 0.001 AND distance_m <= 50
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY distance_m, l.bbl) = 1
)
SELECT id AS camis, bbl AS stated_bbl, nearest_bbl, distance_m
FROM located LEFT JOIN nearest USING (id)
WHERE NOT is_lot
