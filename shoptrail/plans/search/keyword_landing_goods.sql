WITH landings AS (
    SELECT user_id, keyword, lead(viewed_id) OVER trail AS goods_id
    FROM user_requests
    WHERE action_url IS NOT NULL
    WINDOW trail AS (PARTITION BY user_id ORDER BY ts, action_url)
    QUALIFY lead(ts) OVER trail <= ts + INTERVAL 1800 SECOND
), counted AS (
    SELECT keyword, goods_id, count(DISTINCT user_id) AS users, count(*) AS landings
    FROM landings
    WHERE keyword IS NOT NULL AND goods_id IS NOT NULL
    GROUP BY ALL
)
SELECT keyword, (row_number() OVER ranking)::INTEGER AS rank, goods_id, users, landings
FROM counted
WINDOW ranking AS (PARTITION BY keyword ORDER BY users DESC, landings DESC, goods_id DESC)
QUALIFY rank <= 5
