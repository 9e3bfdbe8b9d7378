WITH saved AS (
    SELECT group_name, topic, partition_id, committed_at, max(next_offset) AS next_offset
    FROM offset_commits GROUP BY ALL
), ended AS (
    SELECT *, (SELECT max(msg_offset) + 1 FROM topic_records r
               WHERE r.topic = s.topic AND r.partition_id = s.partition_id
                 AND r.arrived_at <= s.committed_at) AS end_offset
    FROM saved s
)
SELECT *, CASE WHEN end_offset IS NOT NULL THEN greatest(end_offset - next_offset, 0) END AS lag_offsets,
       coalesce(next_offset < lag(next_offset) OVER (PARTITION BY group_name, topic, partition_id
                                                     ORDER BY committed_at), false) AS rewound
FROM ended
