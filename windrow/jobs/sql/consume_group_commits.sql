WITH split AS (
    SELECT *, CASE WHEN msg_offset >= min(msg_offset) FILTER (arrived_at >= '2025-06-01 00:00:05')
                                      OVER (PARTITION BY topic, partition_id) THEN 2 ELSE 1 END AS read_in
    FROM judged
)
SELECT 'test' AS group_name, run_no, topic, partition_id,
       max(msg_offset) FILTER (read_in <= run_no) + 1 AS committed_offset,
       count(*) FILTER (read_in = run_no AND status = 'ok') AS processed_messages,
       count(*) FILTER (read_in = run_no AND status <> 'ok') AS rejected_rows,
       count(DISTINCT msg_offset) FILTER (read_in > run_no) AS lag_records
FROM (SELECT *, unnest(range(1, 3)) AS run_no FROM split) GROUP BY run_no, topic, partition_id
