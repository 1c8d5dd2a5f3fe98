WITH RECURSIVE tenancies AS (
    SELECT DISTINCT camis, bbl, dba.trim(' ').lower() AS name
    FROM inspections WHERE camis IS NOT NULL
), links AS (
    SELECT DISTINCT a.camis AS here, b.camis AS there
    FROM tenancies AS a JOIN tenancies AS b USING (bbl, name)
    WHERE bbl > 0 AND name <> ''
), reach AS (
    SELECT camis, camis AS here FROM tenancies
    UNION
    SELECT camis, there FROM reach JOIN links USING (here)
)
SELECT camis, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY camis
