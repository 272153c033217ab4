WITH charged AS (
    SELECT received_at, (SELECT arg_max(price, write_id) FROM price_writes
                         WHERE goods_id = paid_id AND written_at <= received_at) AS price
    FROM requests
    WHERE paid_id IS NOT NULL
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS payments,
       count(*) - count(price) AS unpriced, coalesce(sum(price), 0)::BIGINT AS amount
FROM charged
GROUP BY ALL
