WITH counted AS (
    SELECT group_name, topic, partition_id, msg_offset, count(fetch_id) AS reads,
           max(msg_offset) FILTER (count(fetch_id) > 0) OVER (PARTITION BY group_name, topic, partition_id) AS highest
    FROM subscriptions JOIN records_once USING (topic)
    LEFT JOIN fetched USING (group_name, topic, partition_id, msg_offset)
    GROUP BY group_name, topic, partition_id, msg_offset
)
SELECT group_name, topic, partition_id, count(*) FILTER (reads = 1) AS read_once,
       count(*) FILTER (reads > 1) AS read_again, count(*) FILTER (reads = 0 AND msg_offset < highest) AS skipped,
       count(*) FILTER (highest IS NULL OR msg_offset > highest) AS pending
FROM counted GROUP BY ALL
