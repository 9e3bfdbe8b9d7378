WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS place FROM records_once
)
SELECT (place - 1) // (SELECT least(50000, (max(place) + 3) // 4) FROM ranked) AS batch_no, topic, partition_id,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS batch_rows
FROM ranked GROUP BY 1, 2, 3
