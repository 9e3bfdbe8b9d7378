SELECT run_id, message, uid, wire AS payload_text, strlen(wire) AS payload_bytes FROM encoded_sends
