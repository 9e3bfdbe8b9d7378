SELECT group_name, window_start, count(*) AS processed_messages, first(raw ORDER BY arrival) AS message_example
FROM usable JOIN readers USING (topic, partition_id)
WHERE CASE WHEN commit_state = 'valid' THEN msg_offset >= committed_offset ELSE offset_reset <> 'largest' END
GROUP BY ALL
