SELECT run_id, 'milestone' AS kind, message AS messages_pushed, min(sent_at) AS reached_at
FROM outbound_messages WHERE message > 0 AND message % 10000 = 0 GROUP BY run_id, message
UNION ALL
SELECT run_id, 'total', count(DISTINCT message), max(sent_at) FROM outbound_messages GROUP BY run_id
