"""What two of the queries return, stated as plain SQL for DuckDB. The tests compare the two."""

EXACT_COPY_GROUPS = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS id_a, b.doc_id AS id_b, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY id_a, id_b
), links AS MATERIALIZED (
    SELECT id_a, id_b
    FROM shared JOIN sizes a ON a.doc_id = id_a JOIN sizes b ON b.doc_id = id_b
    WHERE 100 * n_shared >= 75 * (a.size + b.size - n_shared)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, id_b FROM reachable JOIN links ON id_a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""
