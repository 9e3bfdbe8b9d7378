WITH needs AS (
    SELECT topic, partition_id, min(position) AS needed_from
    FROM (SELECT group_name, topic, partition_id,
                 first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS position
          FROM offset_commits GROUP BY ALL)
    GROUP BY ALL
), fates AS (
    SELECT *, greatest(arrived_at, high_water) < '2025-06-01 00:30:00' AS is_old,
           is_old AND coalesce(msg_offset < needed_from, true) AS expired
    FROM records_once LEFT JOIN needs USING (topic, partition_id)
)
SELECT topic, partition_id, count(*) FILTER (expired) AS expired_records,
       coalesce(sum(octet_length(payload)) FILTER (expired), 0)::BIGINT AS expired_bytes,
       count(*) FILTER (is_old AND NOT expired) AS held_records, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (NOT expired) AS kept_records, min(msg_offset) FILTER (NOT expired) AS first_offset
FROM fates GROUP BY topic, partition_id
