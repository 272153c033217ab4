WITH online AS (
    SELECT minute, count(DISTINCT user_id) AS users
    FROM (SELECT user_id, date_trunc('minute', ts) + to_minutes(unnest(range(5))) AS minute
          FROM user_requests)
    GROUP BY minute
)
SELECT date_trunc('hour', minute) AS hour_start, max(users) AS peak_users,
       first(minute ORDER BY users DESC, minute) AS peak_minute, sum(users) / 60 AS mean_users
FROM online
GROUP BY ALL
