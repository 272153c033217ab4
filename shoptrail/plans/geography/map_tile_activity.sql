WITH points AS (
    SELECT user_id, unnest([4, 8, 12]) AS zoom, (lng + 180) / 360 AS x,
           (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 AS y
    FROM requests JOIN locations USING (ip)
    WHERE lng IS NOT NULL
)
SELECT zoom, greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * x)))::INTEGER AS tile_x,
       greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * y)))::INTEGER AS tile_y,
       count(*) AS events, count(DISTINCT user_id) AS visitors
FROM points
GROUP BY ALL
