SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, uid) AS uid_rank, uid,
       count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS window_share
FROM usable GROUP BY window_start, uid QUALIFY uid_rank <= 3
