WITH tried AS (
    SELECT *, high_water >= window_start + to_seconds(10 + delay_seconds) AS late
    FROM (SELECT *, unnest([0, 5, 10, 30, 60, 300, 900])::BIGINT AS delay_seconds FROM records_once)
)
SELECT topic, delay_seconds, count(*) AS records, count(*) FILTER (late) AS late_records,
       count(*) FILTER (late) / count(*) AS late_share, count(DISTINCT window_start) FILTER (late) AS affected_windows
FROM tried GROUP BY ALL
