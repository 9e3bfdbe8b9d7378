SELECT topic, partition_id, msg_offset, arrived_at, payload FROM records_once
WHERE greatest(arrived_at, high_water) >= '2025-05-31 23:30:00'
  AND greatest(arrived_at, high_water) < '2025-06-01 00:30:00'
