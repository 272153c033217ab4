WITH sightings AS (
    SELECT DISTINCT user_id, ts, ip, radians(lng) AS x, radians(lat) AS y
    FROM user_requests JOIN locations USING (ip)
    WHERE lng IS NOT NULL
), trips AS (
    SELECT *, lead(ts) OVER trail AS to_ts, lead(ip) OVER trail AS to_ip,
           lead(x) OVER trail AS to_x, lead(y) OVER trail AS to_y
    FROM sightings
    WINDOW trail AS (PARTITION BY user_id ORDER BY ts, ip)
)
SELECT user_id, ts AS from_ts, ip AS from_ip, to_ts, to_ip,
       6371 * acos(greatest(-1, least(1,
           sin(y) * sin(to_y) + cos(y) * cos(to_y) * cos(to_x - x)))) AS km
FROM trips
WHERE km > 300 AND km > 900 * epoch(to_ts - ts) / 3600
