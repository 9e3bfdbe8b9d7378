SELECT topic, 0::BIGINT AS partition_id,
       row_number() OVER (PARTITION BY topic ORDER BY sent_at, run_id, message NULLS FIRST, uid) - 1 AS msg_offset,
       NULL::BLOB AS msg_key, sent_at AS arrived_at, wire AS payload_text
FROM encoded_sends WHERE uid IS NOT NULL
