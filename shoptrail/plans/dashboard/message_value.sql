SELECT topic, shard, msg_offset, broker_ts, line FROM messages
