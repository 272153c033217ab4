WITH RECURSIVE paid AS (
    SELECT * FROM timely_requests WHERE user_id IS NOT NULL AND paid_id IS NOT NULL
), busy AS (
    SELECT user_id, alert_ts, count(*) AS payments, count(DISTINCT paid_id) AS goods
    FROM (SELECT DISTINCT user_id, ts AS alert_ts FROM paid) JOIN paid USING (user_id)
    WHERE ts > alert_ts - INTERVAL 300 SECOND AND ts <= alert_ts
    GROUP BY ALL
    HAVING payments >= 5
), fired (user_id, alert_ts) AS (
    SELECT user_id, min(alert_ts) FROM busy GROUP BY user_id
    UNION ALL
    SELECT user_id, min(busy.alert_ts)
    FROM fired JOIN busy USING (user_id)
    WHERE busy.alert_ts >= fired.alert_ts + INTERVAL 3600 SECOND
    GROUP BY user_id
)
SELECT * FROM fired JOIN busy USING (user_id, alert_ts)
