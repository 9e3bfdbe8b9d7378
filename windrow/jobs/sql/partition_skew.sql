SELECT topic, partition_id, count(*) AS records, sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
       count(*) / sum(count(*)) OVER () AS overall_share,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS skew_ratio
FROM records_once GROUP BY topic, partition_id
