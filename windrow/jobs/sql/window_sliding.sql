SELECT opens AS window_start, opens + INTERVAL 10 SECOND AS window_end, count(*) AS processed_messages,
       first(raw ORDER BY arrival) AS message_example
FROM (SELECT raw, arrival, time_bucket(INTERVAL 5 SECOND, arrived_at) - to_seconds(unnest([0, 5])) AS opens
      FROM usable)
GROUP BY opens
