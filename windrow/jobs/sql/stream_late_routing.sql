SELECT topic, window_start, count(*) FILTER (late IS NOT TRUE) AS on_time_records,
       count(*) FILTER (late) AS late_records
FROM (SELECT *, high_water >= window_start + INTERVAL 20 SECOND AS late FROM records_once) GROUP BY ALL
