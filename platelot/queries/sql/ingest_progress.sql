WITH days AS (
    SELECT feed AS topic, make_timestamp(epoch_us(msg_time))::DATE AS msg_date,
           count(*) AS received, count(*) - count(reason) AS accepted, count(reason) AS rejected
    FROM ${decoded_payloads}
    WHERE via = 'topic'
    GROUP BY ALL
)
SELECT *, (sum(accepted) OVER (PARTITION BY topic ORDER BY msg_date))::BIGINT AS accepted_so_far
FROM days
