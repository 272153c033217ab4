WITH RECURSIVE steps AS (
    SELECT user_id, ts, action_url, if(keyword IS NULL, action_url, 'search') AS page
    FROM user_requests
    WHERE coalesce(keyword, viewed_id, store_id) IS NOT NULL
), links AS (
    SELECT DISTINCT page, lead(page) OVER trail AS target
    FROM steps
    WINDOW trail AS (PARTITION BY user_id ORDER BY ts, action_url)
    QUALIFY lead(ts) OVER trail <= ts + INTERVAL 1800 SECOND
), reached (page, depth) USING KEY (page) AS (
    SELECT 'search', 0
    UNION ALL
    SELECT DISTINCT target, depth + 1
    FROM reached JOIN links USING (page)
    WHERE target NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, count(*) AS visits, depth
FROM steps LEFT JOIN reached USING (page)
WHERE page <> 'search'
GROUP BY ALL
