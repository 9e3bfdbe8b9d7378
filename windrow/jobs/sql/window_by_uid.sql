SELECT window_start, uid, count(*) AS processed_messages, first(raw ORDER BY arrival) AS message_example,
       max(waited_ms) AS processing_ms
FROM usable GROUP BY ALL
