WITH RECURSIVE wordings AS MATERIALIZED (
    SELECT violation_description, count(*) AS frequency, row_number() OVER () AS id,
           list_distinct(regexp_extract_all(violation_description, '[\pL\p{Nd}]+')) AS words
    FROM ${clean_inspections}
    WHERE violation_description IS NOT NULL
    GROUP BY violation_description
), uses AS (
    SELECT id, len(words) AS size, unnest(words) AS word FROM wordings
), links AS (
    SELECT a.id AS here, b.id AS there
    FROM uses AS a JOIN uses AS b USING (word)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 10 * count(*) >= 9 * (a.size + b.size - count(*))
), reach AS (
    SELECT id, id AS here FROM wordings
    UNION
    SELECT id, there FROM reach JOIN links USING (here)
)
SELECT own.violation_description, own.frequency,
       first(other.violation_description ORDER BY other.frequency DESC, other.violation_description)
           AS group_text,
       sum(other.frequency)::BIGINT AS group_frequency
FROM reach JOIN wordings AS own USING (id) JOIN wordings AS other ON other.id = reach.here
GROUP BY own.violation_description, own.frequency
