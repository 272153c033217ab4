WITH active AS (
    SELECT DISTINCT user_id, ts::DATE AS day, min(ts::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM user_requests
)
SELECT event_day,
       count(DISTINCT user_id) FILTER (first_day = event_day) AS new_users,
       count(DISTINCT user_id) FILTER (day = event_day) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS event_day FROM active)
JOIN active ON day BETWEEN event_day - 27 AND event_day
GROUP BY event_day
