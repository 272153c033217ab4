SELECT *, price_now - price_then AS difference
FROM (
    SELECT user_id, ts, paid_id AS goods_id,
           (SELECT arg_max(price, write_id) FROM price_writes
            WHERE goods_id = paid_id AND written_at <= ts) AS price_then,
           (SELECT price FROM goods WHERE goods_id = paid_id) AS price_now
    FROM requests
    WHERE paid_id IS NOT NULL
)
