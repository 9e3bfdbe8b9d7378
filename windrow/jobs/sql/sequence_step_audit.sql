WITH steps AS (
    SELECT topic, partition_id, message,
           message::HUGEINT - lag(message) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS step
    FROM usable_once WHERE message IS NOT NULL
)
SELECT topic, partition_id, count(*) AS numbered_records, count(*) FILTER (step = 1) AS in_order,
       count(*) FILTER (step = 0) AS repeats, count(*) FILTER (step NOT IN (0, 1) AND message = 1) AS restarts,
       count(*) FILTER (step > 1 AND message <> 1) AS skips, count(*) FILTER (step < 0 AND message <> 1) AS backwards
FROM steps GROUP BY ALL
