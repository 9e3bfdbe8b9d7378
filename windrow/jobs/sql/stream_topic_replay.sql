SELECT DISTINCT topic, partition_id, msg_offset, arrived_at, msg_key, payload FROM topic_records
