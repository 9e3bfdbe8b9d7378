SELECT group_name, topic, partition_id, msg_offset, arrived_at, payload
FROM topic_records JOIN tails USING (topic, partition_id)
WHERE offset_reset = 'largest' AND msg_offset >= start_offset
