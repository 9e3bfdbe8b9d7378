WITH marked AS (
    SELECT *, processing_ms > expected_ms AS overran,
           row_number() OVER (PARTITION BY bench_id ORDER BY line_no)
           - row_number() OVER (PARTITION BY bench_id, overran ORDER BY line_no) AS island
    FROM console_reports
), streaks AS (
    SELECT *, count(*) OVER (PARTITION BY bench_id, overran, island) AS streak FROM marked
)
SELECT bench_id, count(line_no) AS reports, coalesce(sum(processed_messages), 0)::BIGINT AS messages,
       count(*) FILTER (overran) AS overruns, coalesce(max(streak) FILTER (overran), 0) AS longest_overrun_streak,
       1000 * sum(processed_messages) / nullif(sum(processing_ms), 0) AS messages_per_second,
       sum(processing_ms) / nullif(sum(expected_ms), 0) AS overrun_ratio
FROM bench_runs LEFT JOIN streaks USING (bench_id) GROUP BY bench_id
