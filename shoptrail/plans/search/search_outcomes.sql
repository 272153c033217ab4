WITH steps AS (
    SELECT keyword,
           CASE WHEN (lead(ts) OVER trail <= ts + INTERVAL 1800 SECOND) IS NOT TRUE THEN 'exit'
                WHEN lead(viewed_id) OVER trail IS NOT NULL THEN 'view'
                WHEN lead(keyword) OVER trail IS NOT NULL THEN 'search'
                ELSE 'other' END AS outcome
    FROM user_requests
    WHERE action_url IS NOT NULL
    WINDOW trail AS (PARTITION BY user_id ORDER BY ts, action_url)
)
SELECT keyword, count(*) AS searches,
       count(*) FILTER (outcome = 'view') AS viewed,
       count(*) FILTER (outcome = 'search') AS searched_again,
       count(*) FILTER (outcome = 'other') AS went_elsewhere,
       count(*) FILTER (outcome = 'exit') AS exited,
       viewed / searches AS view_rate
FROM steps
WHERE keyword IS NOT NULL
GROUP BY keyword
