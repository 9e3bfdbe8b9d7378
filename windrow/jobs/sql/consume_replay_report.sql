SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end,
       max(waited_ms) AS processing_ms, 10000::BIGINT AS expected_ms, count(*) AS processed_messages,
       first(raw ORDER BY arrival) AS message_example, first(compact ORDER BY arrival) AS recovered_json
FROM usable GROUP BY window_start
