SELECT topic, shard, msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER by_offset - 1 AS last_missing,
       lead(msg_offset) OVER by_offset - msg_offset - 1 AS missing,
       broker_ts AS before_ts,
       lead(broker_ts) OVER by_offset AS after_ts
FROM messages
WINDOW by_offset AS (PARTITION BY topic, shard ORDER BY msg_offset)
QUALIFY missing > 0
