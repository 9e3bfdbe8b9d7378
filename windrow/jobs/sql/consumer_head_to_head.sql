WITH reads AS (
    SELECT group_name, topic, partition_id, msg_offset, epoch_us(min(fetched_at)) AS read_at FROM fetched GROUP BY ALL
), pairs AS (
    SELECT topic, a.group_name AS group_a, b.group_name AS group_b
    FROM subscriptions a JOIN subscriptions b USING (topic) WHERE a.group_name < b.group_name
), leads AS (
    SELECT topic, a.group_name AS group_a, b.group_name AS group_b, b.read_at - a.read_at AS lead_us
    FROM reads a JOIN reads b USING (topic, partition_id, msg_offset)
)
SELECT topic, group_a, group_b, count(lead_us) AS both_records,
       (SELECT count(*) FROM reads r WHERE r.topic = pairs.topic AND r.group_name = pairs.group_a)
           - count(lead_us) AS only_a_records,
       (SELECT count(*) FROM reads r WHERE r.topic = pairs.topic AND r.group_name = pairs.group_b)
           - count(lead_us) AS only_b_records,
       count(*) FILTER (lead_us > 0) AS a_first, count(*) FILTER (lead_us < 0) AS b_first,
       floor(list(lead_us ORDER BY lead_us)[(count(lead_us) + 1) // 2] / 1000)::BIGINT AS median_lead_ms
FROM pairs LEFT JOIN leads USING (topic, group_a, group_b) GROUP BY topic, group_a, group_b
