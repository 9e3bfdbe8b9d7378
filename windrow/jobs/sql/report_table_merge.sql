WITH loads AS (
    SELECT topic, partition_id, msg_offset, greatest(arrived_at, high_water) AS reached,
           CASE WHEN reached >= '2025-06-01 00:30:05' THEN 4 WHEN reached >= '2025-06-01 00:00:05' THEN 3
                WHEN reached >= '2025-05-31 23:30:05' THEN 2 ELSE 1 END::BIGINT AS load_no
    FROM records_once
)
SELECT topic, window_start, count(*) AS processed_messages, first(raw ORDER BY arrival) AS message_example,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM usable JOIN loads USING (topic, partition_id, msg_offset) GROUP BY ALL
