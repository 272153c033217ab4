WITH viewers AS (
    SELECT viewed_id AS goods_id, user_id, count(*) AS views, min(ts) AS first_view
    FROM user_requests
    WHERE viewed_id IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, EXISTS (SELECT 1 FROM user_requests AS pay
                      WHERE pay.user_id = viewers.user_id AND paid_id = goods_id
                        AND ts >= first_view) AS bought
    FROM viewers
)
SELECT goods_id, sum(views)::BIGINT AS views, count(*) AS viewers,
       count(*) FILTER (bought) AS converted, converted / count(*) AS conversion_rate
FROM judged
GROUP BY goods_id
