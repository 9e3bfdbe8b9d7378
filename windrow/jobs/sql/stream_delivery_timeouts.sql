SELECT DISTINCT run_id, topic, message, uid, sent_at FROM outbound_messages s
WHERE message IS NOT NULL AND uid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM usable r
    WHERE r.topic = s.topic AND r.message = s.message AND r.uid = s.uid
      AND r.arrived_at BETWEEN s.sent_at - INTERVAL 5 SECOND AND s.sent_at + INTERVAL 10 SECOND)
