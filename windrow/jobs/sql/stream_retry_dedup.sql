SELECT topic, partition_id, msg_offset, arrived_at, message, uid
FROM (SELECT *, lag(arrived_at) OVER (PARTITION BY topic, message, uid ORDER BY arrival) AS previous FROM usable_once)
WHERE message IS NULL OR previous IS NULL OR arrived_at > previous + INTERVAL 120 SECOND
