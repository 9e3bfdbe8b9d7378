SELECT topic, window_start, records, history / 30 AS baseline
FROM (SELECT topic, window_start, count(*) AS records, min(window_start) OVER (PARTITION BY topic) AS began,
             coalesce(sum(count(*)) OVER (PARTITION BY topic ORDER BY window_start RANGE BETWEEN
                      INTERVAL 300 SECOND PRECEDING AND INTERVAL 10 SECOND PRECEDING), 0) AS history
      FROM records_once GROUP BY topic, window_start)
WHERE window_start >= began + INTERVAL 300 SECOND AND records >= 10 AND records * 30 > history * 5
