-- Tries every stretch from one batch through a later one.
WITH batches AS (
    SELECT *, sum(arrivals) OVER (PARTITION BY topic, partition_id ORDER BY batch_no) AS so_far
    FROM (SELECT topic, partition_id, epoch_us(arrived_at) // 5000000 AS batch_no, count(*) AS arrivals
          FROM records_once GROUP BY ALL)
), stretches AS (
    SELECT topic, partition_id, b.arrivals, b.so_far - a.so_far + a.arrivals AS brought,
           b.batch_no - a.batch_no + 1 AS span,
           max((brought + span + 1) // (span + 2)) OVER (PARTITION BY topic, partition_id) AS cap
    FROM batches a JOIN batches b USING (topic, partition_id) WHERE a.batch_no <= b.batch_no
)
SELECT topic, partition_id, max(arrivals) AS peak_batch_records, max(cap)::BIGINT AS min_cap,
       greatest(max(brought - cap * span), 0)::BIGINT AS max_backlog
FROM stretches GROUP BY ALL
