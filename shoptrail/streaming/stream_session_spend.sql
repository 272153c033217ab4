WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 1800 SECOND AS starts
    FROM timely_requests
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(paid_id) AS payments, coalesce(sum(price), 0)::BIGINT AS amount
FROM numbered LEFT JOIN goods ON paid_id = goods_id
GROUP BY user_id, visit
