SELECT group_name, topic, partition_id, committed_offset, end_offset, commit_state,
       count(*) FILTER (unread) AS lag_records, min(arrived_at) FILTER (unread) AS oldest_unread_at
FROM (SELECT *, committed_offset IS NULL OR msg_offset >= committed_offset AS unread
      FROM readers JOIN records_once USING (topic, partition_id))
GROUP BY ALL
