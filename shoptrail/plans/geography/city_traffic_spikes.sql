WITH hours AS (
    SELECT city, date_trunc('hour', ts) AS hour_start, count(*) AS events
    FROM requests JOIN locations USING (ip)
    WHERE city IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT now.*, coalesce(past.events, 0) AS earlier
    FROM (SELECT *, hour_start - to_days(unnest(range(1, 8))::INT) AS past_hour FROM hours) AS now
    LEFT JOIN hours AS past ON past.city = now.city AND past.hour_start = past_hour
)
SELECT city, hour_start, events, avg(earlier) AS baseline,
       (events - baseline) / sqrt(var_pop(earlier) + baseline + 1) AS score
FROM history
GROUP BY city, hour_start, events
HAVING events >= 20 AND baseline > 0 AND score > 5
