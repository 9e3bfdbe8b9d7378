WITH lost AS (
    SELECT run_id, message, message::HUGEINT - row_number() OVER (PARTITION BY run_id ORDER BY message) AS island
    FROM outbound_messages LEFT JOIN usable USING (topic, message, uid)
    WHERE message IS NOT NULL AND uid IS NOT NULL GROUP BY run_id, message HAVING count(msg_offset) = 0
)
SELECT run_id, min(message) AS first_message, max(message) AS last_message, count(*) AS lost_messages
FROM lost GROUP BY run_id, island
