WITH credited AS (
    SELECT user_id, paid_id,
           (SELECT first(keyword ORDER BY search.ts DESC, keyword DESC)
            FROM user_requests AS search
            WHERE search.user_id = pay.user_id AND search.keyword IS NOT NULL
              AND search.ts BETWEEN pay.ts - INTERVAL 24 HOUR AND pay.ts) AS keyword
    FROM user_requests AS pay
    WHERE paid_id IS NOT NULL
)
SELECT keyword, count(*) AS payments, count(DISTINCT user_id) AS buyers,
       coalesce(sum(price), 0)::BIGINT AS amount
FROM credited LEFT JOIN goods ON paid_id = goods_id
WHERE keyword IS NOT NULL
GROUP BY keyword
