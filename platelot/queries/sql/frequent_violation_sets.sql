-- Counts every subset of every visit's codes.
WITH RECURSIVE cited AS (
    SELECT *, count(DISTINCT (camis, inspection_date)) OVER () AS visits,
           count(*) OVER (PARTITION BY violation_code) / visits AS share
    FROM ${citations}
), subsets AS (
    SELECT camis, inspection_date, visits, [violation_code] AS codes, share AS expected
    FROM cited WHERE violation_code IS NOT NULL
    UNION ALL
    SELECT camis, inspection_date, visits, list_append(codes, violation_code), expected * share
    FROM subsets JOIN cited USING (camis, inspection_date, visits)
    WHERE violation_code > codes[-1]
)
SELECT array_to_string(codes, ',') AS violation_codes, len(codes)::INT AS set_size,
       count(*) AS num_visits, count(*) / visits / max(expected) AS lift
FROM subsets
WHERE len(codes) > 1
GROUP BY codes, visits
HAVING count(*) >= 5 AND 500 * count(*) >= visits
