WITH steps AS (
    SELECT * FROM user_requests WHERE action_url IS NOT NULL
), marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 1800 SECOND AS starts
    FROM steps
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(keyword) AS searches, count(paid_id) AS payments,
       first(action_url ORDER BY ts, action_url) AS entry_url,
       last(action_url ORDER BY ts, action_url) AS exit_url
FROM numbered
GROUP BY user_id, visit
