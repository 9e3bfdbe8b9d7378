SELECT topic, date_trunc('hour', arrived_at) AS hour_start, count(*) FILTER (status = 'ok') AS stored_messages,
       count(*) FILTER (status <> 'ok') AS quarantined_records,
       count(DISTINCT uid) FILTER (status = 'ok') AS distinct_uids
FROM (SELECT DISTINCT * FROM judged) GROUP BY ALL
