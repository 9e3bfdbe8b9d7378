WITH ends AS (
    SELECT topic, max(msg_offset) + 1 AS end_offset FROM topic_records WHERE partition_id = 0 GROUP BY ALL
)
SELECT topic, 0::BIGINT AS partition_id,
       coalesce(end_offset, 0) - 1
           + row_number() OVER (PARTITION BY topic ORDER BY min(sent_at), run_id, message, uid) AS msg_offset,
       min(sent_at) AS arrived_at, wire AS payload_text
FROM encoded_sends ANTI JOIN usable USING (topic, message, uid) LEFT JOIN ends USING (topic)
WHERE message IS NOT NULL AND uid IS NOT NULL
GROUP BY run_id, topic, message, uid, wire, end_offset
