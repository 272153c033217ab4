WITH buyers AS (
    SELECT user_id, (DATE '2024-04-01' - max(ts)::DATE)::INTEGER AS recency_days,
           count(*) AS payments, coalesce(sum(price), 0)::BIGINT AS amount
    FROM user_requests LEFT JOIN goods ON paid_id = goods_id
    WHERE paid_id IS NOT NULL AND ts < TIMESTAMP '2024-04-01'
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
