SELECT topic, window_start, arrived_at AS first_seen, partition_id, msg_offset,
       message AS first_message, uid AS first_uid, raw AS message_example
FROM usable QUALIFY row_number() OVER (PARTITION BY topic, window_start ORDER BY arrival) = 1
