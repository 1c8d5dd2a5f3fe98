WITH RECURSIVE answers AS ${responses},
pages AS (
    SELECT DISTINCT ON (feed, pull_id, page_offset)
           feed, pull_id, page_offset, len(elements) AS size,
           len([e FOR e IN elements IF json_type(e) = 'OBJECT']) AS records
    FROM answers
    WHERE elements IS NOT NULL
    ORDER BY fetch_id
), walk AS (
    SELECT DISTINCT feed, pull_id, 0::BIGINT AS page_offset FROM answers
    UNION ALL
    SELECT feed, pull_id, page_offset + size
    FROM walk JOIN pages USING (feed, pull_id, page_offset)
    WHERE size > 0
), progress AS (
    SELECT feed, pull_id, count(*) FILTER (size > 0) AS pages_read,
           coalesce(sum(records), 0)::BIGINT AS records_read, max(page_offset) AS resume_offset,
           count(*) FILTER (size = 0) > 0 AS complete
    FROM walk LEFT JOIN pages USING (feed, pull_id, page_offset)
    GROUP BY ALL
), attempts AS (
    SELECT feed, pull_id, count(*) AS num_responses, count(*) - count(elements) AS failed_responses
    FROM answers
    GROUP BY ALL
)
SELECT * FROM attempts JOIN progress USING (feed, pull_id)
