WITH sold AS (
    SELECT goods_id, count(paid_id) AS payments, count(paid_id) * price AS amount
    FROM goods LEFT JOIN requests ON paid_id = goods_id
    GROUP BY goods_id, price
), summed AS (
    SELECT goods_id, sum(amount) OVER (ORDER BY amount DESC, goods_id DESC) AS so_far,
           sum(amount) OVER () AS whole
    FROM sold
    WHERE amount > 0
)
SELECT goods_id, payments, amount, so_far / whole AS cumulative_share,
       CASE WHEN amount <= 0 THEN 'none'
            WHEN (so_far - amount) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - amount) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM sold LEFT JOIN summed USING (goods_id)
