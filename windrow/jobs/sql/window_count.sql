SELECT topic, time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start, count(*) AS records,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes
FROM topic_records GROUP BY ALL
