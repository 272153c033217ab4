WITH steps AS (
    SELECT *, CASE WHEN keyword IS NOT NULL THEN 'search'
                   WHEN paid_id IS NOT NULL THEN 'pay'
                   WHEN action_url LIKE '/item/%' THEN 'item'
                   WHEN action_url LIKE '/store/%' THEN 'store'
                   ELSE 'other' END AS kind,
           ts - INTERVAL 1800 SECOND AS since
    FROM user_requests
    WHERE action_url IS NOT NULL
), paths AS (
    SELECT user_id,
           concat_ws('>', if(lag(ts, 3) OVER trail >= since, lag(kind, 3) OVER trail, NULL),
                          if(lag(ts, 2) OVER trail >= since, lag(kind, 2) OVER trail, NULL),
                          if(lag(ts, 1) OVER trail >= since, lag(kind, 1) OVER trail, NULL),
                          kind) AS path
    FROM steps
    WINDOW trail AS (PARTITION BY user_id ORDER BY ts, action_url)
    QUALIFY kind = 'pay'
)
SELECT path, count(*) AS payments, count(DISTINCT user_id) AS buyers,
       count(*) / sum(count(*)) OVER () AS share
FROM paths
GROUP BY path
