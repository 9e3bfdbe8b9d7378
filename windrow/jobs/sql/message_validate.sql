SELECT topic, partition_id, msg_offset, status FROM judged
