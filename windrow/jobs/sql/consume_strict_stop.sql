SELECT topic, partition_id, stop_offset IS NOT NULL AS failed, stop_offset,
       min(status) FILTER (msg_offset = stop_offset) AS stop_status,
       count(DISTINCT msg_offset) FILTER (stop_offset IS NULL OR msg_offset < stop_offset) AS accepted_records
FROM (SELECT *, min(msg_offset) FILTER (status <> 'ok') OVER (PARTITION BY topic, partition_id) AS stop_offset
      FROM judged)
GROUP BY topic, partition_id, stop_offset
