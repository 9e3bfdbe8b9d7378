SELECT topic, partition_id, msg_offset, arrived_at, raw, message, uid FROM usable
