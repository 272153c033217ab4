SELECT topic, shard, backfilled_to,
       count(*) FILTER (msg_offset <= backfilled_to) AS backfilled,
       count(*) - backfilled AS streamed,
       count(*) FILTER (coalesce(length(url), 0) < 4) AS rejected,
       coalesce(sum(price), 0)::BIGINT AS amount
FROM (
    SELECT topic, shard, msg_offset, string_split(line, chr(9))[4] AS url,
           CASE WHEN url LIKE '/pay%' THEN string_split(url, '/')[-1] END AS goods_id,
           max(msg_offset) FILTER (broker_ts < TIMESTAMP '2024-03-18')
               OVER (PARTITION BY topic, shard) AS backfilled_to
    FROM messages
    WHERE topic IN ('shop_web', 'shop_app')
)
LEFT JOIN goods USING (goods_id)
GROUP BY topic, shard, backfilled_to
