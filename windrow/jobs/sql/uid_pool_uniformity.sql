WITH counts AS (
    SELECT run_id, uid, count(*) AS seen, avg(count(*)) OVER (PARTITION BY run_id) AS expected
    FROM (SELECT DISTINCT run_id, message, uid FROM outbound_messages WHERE uid IS NOT NULL) GROUP BY run_id, uid
)
SELECT run_id, sum(seen)::BIGINT AS messages, count(*) AS distinct_uids, first(uid ORDER BY seen DESC, uid) AS top_uid,
       max(seen) / sum(seen) AS top_share, sum((seen - expected) ** 2 / expected) AS chi_square
FROM counts GROUP BY run_id
