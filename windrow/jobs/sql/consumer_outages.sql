SELECT group_name, topic, fetched_at AS silent_since,
       lead(fetched_at) OVER (PARTITION BY group_name, topic ORDER BY fetched_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(fetched_at) OVER ())) - epoch_us(fetched_at)) // 1000 AS silent_ms
FROM fetch_ranges QUALIFY silent_ms >= 60000
