WITH sold AS (
    SELECT ts::DATE AS event_day, goods_id, count(*) AS payments, sum(price)::BIGINT AS amount
    FROM requests JOIN goods ON paid_id = goods_id
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY amount DESC, goods_id DESC)::INT AS rank,
       goods_id, payments, amount
FROM sold
QUALIFY rank <= 10
