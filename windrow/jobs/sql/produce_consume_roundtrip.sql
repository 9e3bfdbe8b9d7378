SELECT topic, time_bucket(INTERVAL 10 SECOND, sent_at) AS window_start,
       count(*) OVER (PARTITION BY topic, window_start) AS processed_messages,
       wire AS message_example, message AS first_message, uid AS first_uid
FROM encoded_sends WHERE uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, window_start ORDER BY sent_at, run_id, message NULLS FIRST, uid) = 1
