WITH located AS (
    SELECT * FROM requests JOIN locations USING (ip) WHERE city IS NOT NULL
), points AS (
    SELECT city, ts AS point_ts, ip AS point_ip, lng, lat
    FROM located
    WHERE lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC NULLS LAST, ip DESC) = 1
)
SELECT * FROM (SELECT city, count(*) AS events FROM located GROUP BY city)
LEFT JOIN points USING (city)
