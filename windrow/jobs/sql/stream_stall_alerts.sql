WITH gaps AS (
    SELECT topic, partition_id, arrived_at AS silent_since,
           lead(arrived_at) OVER (PARTITION BY topic, partition_id ORDER BY arrived_at) AS resumed_at,
           max(arrived_at) OVER () AS clock
    FROM topic_records
)
SELECT * EXCLUDE (clock), (epoch_us(coalesce(resumed_at, clock)) - epoch_us(silent_since)) // 1000 AS silent_ms
FROM gaps WHERE silent_ms >= 60000
