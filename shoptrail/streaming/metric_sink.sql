WITH points AS (
    SELECT 'city' AS metric, city AS entry, ts AS point_ts, ip AS point_ip, lng, lat
    FROM consumed JOIN locations USING (ip)
    WHERE lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC NULLS LAST, ip DESC) = 1
)
SELECT * FROM topic_totals LEFT JOIN points USING (metric, entry)
