WITH settings AS (
    SELECT delay_factor, backpressure, coalesce(max_rate::VARCHAR, 'none') AS rate_cap, threads,
           count(DISTINCT bench_id) AS runs, count(*) AS reports,
           count(*) FILTER (processing_ms > expected_ms) / count(*) AS overrun_share,
           1000 * sum(processed_messages) / nullif(sum(processing_ms), 0) AS messages_per_second
    FROM console_reports JOIN bench_runs USING (bench_id) GROUP BY ALL
)
SELECT settings.*, settings.messages_per_second / nullif(single.messages_per_second, 0) AS speedup
FROM settings LEFT JOIN (FROM settings WHERE threads = 1) single USING (delay_factor, backpressure, rate_cap)
