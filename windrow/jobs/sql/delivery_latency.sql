WITH latencies AS (
    SELECT topic, sent_at, floor((epoch_us(min(arrived_at)) - epoch_us(sent_at)) / 1000)::BIGINT AS ms
    FROM (SELECT run_id, topic, message, uid, min(sent_at) AS sent_at FROM outbound_messages GROUP BY ALL)
    JOIN usable USING (topic, message, uid)
    WHERE arrived_at BETWEEN sent_at - INTERVAL 5 SECOND AND sent_at + INTERVAL 10 MINUTE
    GROUP BY run_id, topic, message, uid, sent_at
)
SELECT topic, date_trunc('minute', sent_at) AS minute_start, count(*) AS delivered,
       list(ms ORDER BY ms)[(count(*) + 1) // 2] AS p50_ms,
       list(ms ORDER BY ms)[(count(*) * 99 + 99) // 100] AS p99_ms, max(ms) AS max_ms
FROM latencies GROUP BY 1, 2
