SELECT topic, date_trunc('minute', arrived_at) AS minute_start,
       count(*) FILTER (status = 'ok') AS ok_records, count(*) FILTER (status = 'empty') AS empty_records,
       count(*) FILTER (status = 'malformed') AS malformed_records,
       count(*) FILTER (status = 'missing_uid') AS missing_uid_records,
       count(*) FILTER (status <> 'ok') / count(*) AS bad_share,
       max(coalesce(octet_length(payload), 0)) AS max_payload_bytes
FROM (SELECT DISTINCT * FROM judged) GROUP BY ALL
