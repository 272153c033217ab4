WITH steps AS (
    SELECT user_id, keyword, lead(keyword) OVER trail AS next_keyword
    FROM user_requests
    WHERE keyword <> ''
    WINDOW trail AS (PARTITION BY user_id ORDER BY ts, keyword)
    QUALIFY lead(ts) OVER trail <= ts + INTERVAL 300 SECOND AND next_keyword <> keyword
)
SELECT keyword, next_keyword, count(*) AS refinements, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY keyword) AS share
FROM steps
GROUP BY keyword, next_keyword
