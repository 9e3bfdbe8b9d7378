WITH moments AS (
    SELECT uid, arrived_at, count(*) AS messages,
           arrived_at > lag(arrived_at) OVER (PARTITION BY uid ORDER BY arrived_at) + INTERVAL 60 SECOND AS opens
    FROM usable GROUP BY uid, arrived_at
)
SELECT uid, min(arrived_at) AS session_start, max(arrived_at) AS session_end, sum(messages)::BIGINT AS messages
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY uid ORDER BY arrived_at) AS session_no FROM moments)
GROUP BY uid, session_no
