SELECT topic, period_seconds, time_bucket(to_seconds(period_seconds), arrived_at) AS period_start,
       count(*) AS processed_messages, count(DISTINCT window_start) AS active_windows,
       max(in_window) AS peak_window_messages, min(arrived_at) AS first_seen,
       first(raw ORDER BY arrival) AS message_example
FROM (SELECT *, count(*) OVER (PARTITION BY topic, window_start) AS in_window,
             unnest([10, 60, 3600])::BIGINT AS period_seconds
      FROM usable)
GROUP BY ALL
