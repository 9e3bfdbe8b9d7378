WITH logged AS (
    SELECT topic, message, uid, count(DISTINCT run_id) AS runs FROM outbound_messages
    WHERE message IS NOT NULL AND uid IS NOT NULL GROUP BY ALL
), held AS (
    SELECT topic, message, uid, count(*) AS copies FROM usable_once WHERE message IS NOT NULL GROUP BY ALL
)
SELECT topic, sum(s)::BIGINT AS sent, sum(r)::BIGINT AS received, sum(greatest(s - r, 0))::BIGINT AS lost,
       sum(if(s > 0, greatest(r - s, 0), 0))::BIGINT AS duplicated, sum(if(s = 0, r, 0))::BIGINT AS unlogged
FROM (SELECT topic, coalesce(runs, 0) AS s, coalesce(copies, 0) AS r
      FROM logged FULL JOIN held USING (topic, message, uid))
GROUP BY topic HAVING sum(s) > 0
