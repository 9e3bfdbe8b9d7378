SELECT uid, count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       last(topic ORDER BY arrival) AS last_topic, last(message ORDER BY arrival) AS last_message
FROM usable GROUP BY uid
