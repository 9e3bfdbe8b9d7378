SELECT topic, partition_id, time_bucket(INTERVAL 5 SECOND, greatest(arrived_at, high_water)) AS batch_start,
       min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset, count(*) AS records
FROM records_once GROUP BY ALL
