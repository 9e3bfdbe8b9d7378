-- Views that the statements share. DuckDB reads strict JSON only and takes the first of a repeated
-- name, so single quotes and repeated names are left to the decoder's own tests.
WITH texts AS (
    SELECT *, decode(payload, 'replace') AS raw,
           time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start
    FROM topic_records
), objects AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw END AS doc FROM texts
), judged AS (
    SELECT * EXCLUDE (doc), TRY_CAST(doc ->> 'message' AS BIGINT) AS message, doc ->> 'uid' AS uid,
           CASE WHEN raw IS NULL OR regexp_full_match(raw, '[ \t\r\n]*') THEN 'empty'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(doc, '$.message') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'malformed'
                WHEN (doc ->> 'message') IS NOT NULL AND message IS NULL THEN 'malformed'
                WHEN uid IS NULL THEN 'missing_uid'
                ELSE 'ok' END AS status
    FROM objects
), usable AS (
    SELECT *, '{' || coalesce('"message":' || message || ',', '') || '"uid":' || to_json(uid) || '}' AS compact,
           epoch_ms(window_start) + 10000 - epoch_us(arrived_at) // 1000 AS waited_ms,
           (arrived_at, topic, partition_id, msg_offset) AS arrival
    FROM judged WHERE status = 'ok'
), usable_once AS (
    SELECT DISTINCT * FROM usable
), records_once AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start,
           max(arrived_at) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM (SELECT DISTINCT * FROM topic_records)
), encoded_sends AS (
    SELECT *, '{"message": ' || coalesce(message::VARCHAR, 'null') || ', "uid":' || to_json(uid) || '}' AS wire
    FROM outbound_messages
), planned AS (
    SELECT *, ('0x' || left(md5(plan_id || ':' || message), 8))::BIGINT % pool_size AS pool_slot,
           md5(plan_id || ':uid:' || pool_slot)::UUID::VARCHAR AS uid
    FROM (SELECT plan_id, topic, coalesce(pool_size, 100) AS pool_size, unnest(range(1, end_exclusive)) AS message
          FROM producer_plans WHERE coalesce(pool_size, 100) >= 1)
), readers AS (
    SELECT *, CASE WHEN committed_offset IS NULL THEN 'none'
                   WHEN committed_offset BETWEEN start_offset AND end_offset THEN 'valid'
                   ELSE 'out_of_range' END AS commit_state
    FROM subscriptions
    JOIN (SELECT topic, partition_id, min(msg_offset) AS start_offset, max(msg_offset) + 1 AS end_offset
          FROM topic_records GROUP BY ALL) USING (topic)
    LEFT JOIN (SELECT group_name, topic, partition_id,
                      first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS committed_offset
               FROM offset_commits GROUP BY ALL) USING (group_name, topic, partition_id)
), tails AS (
    SELECT group_name, offset_reset, topic, partition_id, min(msg_offset) AS start_offset
    FROM subscriptions JOIN topic_records USING (topic) WHERE arrived_at >= subscribed_at GROUP BY ALL
), fetched AS (
    SELECT f.group_name, f.fetch_id, f.fetched_at, r.*
    FROM fetch_ranges f JOIN records_once r USING (topic, partition_id)
    WHERE msg_offset >= from_offset AND msg_offset < until_offset
), console_blocks AS (
    SELECT bench_id, line_no,
           list(rtrim(line_text, ' ' || chr(13))) OVER (PARTITION BY bench_id ORDER BY line_no
                                                        RANGE BETWEEN CURRENT ROW AND 5 FOLLOWING) AS block
    FROM (SELECT DISTINCT * FROM console_lines)
), console_reports AS (
    SELECT bench_id, line_no, TRY_CAST(block[2][18:] AS BIGINT) AS processing_ms,
           TRY_CAST(block[3][16:] AS BIGINT) AS expected_ms, TRY_CAST(block[4][21:] AS BIGINT) AS processed_messages,
           block[5][18:] AS message_example, block[6][17:] AS recovered_json
    FROM console_blocks
    WHERE block[1] = repeat('*', 75)
      AND regexp_full_match(block[2], 'Processing time: [0-9]{1,12}')
      AND regexp_full_match(block[3], 'Expected time: [0-9]{1,12}')
      AND regexp_full_match(block[4], 'Processed messages: [0-9]{1,12}')
      AND starts_with(block[5], 'Message example: ') AND starts_with(block[6], 'Recovered json: ')
)
