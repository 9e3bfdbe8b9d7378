SELECT topic, partition_id, msg_offset, raw, compact AS recovered_json FROM usable
