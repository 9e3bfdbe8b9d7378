SELECT plan_id, topic, message, uid, NULL::BLOB AS msg_key,
       '{"message": ' || message || ', "uid":"' || uid || '"}' AS payload_text
FROM planned
