WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY ip ORDER BY epoch_us(ts)
                             RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM requests
    WHERE ip IS NOT NULL AND ts IS NOT NULL
)
SELECT ip, max(recent) AS peak_requests, first(ts ORDER BY recent DESC, ts) AS peak_ts,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM loads
GROUP BY ip
HAVING peak_requests >= 30
