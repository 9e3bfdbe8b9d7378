WITH RECURSIVE members AS (
    SELECT uid, min(topic) AS topic FROM usable GROUP BY uid HAVING count(DISTINCT topic) = 1
), steps AS (
    SELECT DISTINCT a.uid AS one, b.uid AS other
    FROM usable a JOIN usable b ON a.topic = b.topic AND a.partition_id = b.partition_id
         AND a.msg_offset + 1 = b.msg_offset AND a.message::HUGEINT + 1 = b.message
    WHERE a.uid IN (SELECT uid FROM members) AND b.uid IN (SELECT uid FROM members)
), links AS (
    SELECT one, other FROM steps UNION SELECT other, one FROM steps
), reached(origin, uid) AS (
    SELECT uid, uid FROM members
    UNION
    SELECT origin, other FROM reached JOIN links ON uid = one WHERE other > origin
)
SELECT uid, topic, min(origin) AS pool_id, count(*) OVER (PARTITION BY min(origin)) AS pool_uids
FROM members JOIN reached USING (uid) GROUP BY uid, topic
