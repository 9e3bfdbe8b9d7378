SELECT topic, partition_id, lag(msg_offset) OVER along + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing_offsets, lag(arrived_at) OVER along AS before_at, arrived_at AS after_at
FROM records_once
WINDOW along AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing_offsets > 0
