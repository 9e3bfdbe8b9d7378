SELECT group_name, opens AS window_start, count(*) AS processed_messages,
       first(raw ORDER BY fetched_at, fetch_id, msg_offset) AS message_example,
       epoch_ms(opens) + 10000 - epoch_us(min(fetched_at)) // 1000 AS processing_ms, 10000::BIGINT AS expected_ms
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, fetched_at) AS opens FROM fetched)
JOIN usable_once USING (topic, partition_id, msg_offset)
GROUP BY group_name, opens
