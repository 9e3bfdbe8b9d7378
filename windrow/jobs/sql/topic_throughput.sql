WITH lifetime AS (
    SELECT topic, unnest(generate_series(min(window_start), max(window_start), INTERVAL 10 SECOND)) AS window_start
    FROM records_once GROUP BY topic
), rates AS (
    SELECT topic, window_start, count(msg_offset) / 10 AS rate
    FROM lifetime LEFT JOIN records_once USING (topic, window_start) GROUP BY ALL
)
SELECT topic, count(*) AS total_windows, count(*) FILTER (rate = 0) AS empty_windows, avg(rate) AS mean_rate,
       list(rate ORDER BY rate)[(count(*) * 95 + 99) // 100] AS p95_rate, max(rate) AS peak_rate,
       first(window_start ORDER BY rate DESC, window_start) AS peak_window_start
FROM rates GROUP BY topic
