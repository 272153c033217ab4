WITH changes AS (
    SELECT *, lag(price) OVER (PARTITION BY goods_id ORDER BY write_id) AS old_price
    FROM price_writes
    QUALIFY old_price <> price
)
SELECT write_id, goods_id, old_price, price AS new_price,
       count(*) FILTER (ts >= written_at - INTERVAL 72 HOUR AND ts < written_at) AS payments_before,
       count(*) FILTER (ts >= written_at AND ts < written_at + INTERVAL 72 HOUR) AS payments_after
FROM changes LEFT JOIN requests ON paid_id = goods_id
GROUP BY ALL
