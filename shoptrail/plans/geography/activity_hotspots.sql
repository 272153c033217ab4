WITH RECURSIVE cells AS (
    SELECT floor(8 * lng)::INTEGER AS x, floor(8 * lat)::INTEGER AS y, count(*) AS events,
           sum(lng) AS lng_sum, sum(lat) AS lat_sum
    FROM requests JOIN locations USING (ip)
    WHERE lng IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 20
), reached (x, y, origin) AS (
    SELECT x, y, [x, y] FROM cells
    UNION
    SELECT cells.x, cells.y, origin
    FROM reached JOIN cells ON abs(cells.x - reached.x) <= 1 AND abs(cells.y - reached.y) <= 1
)
SELECT origin[1] AS cell_x, origin[2] AS cell_y, count(*) AS cells, sum(events)::BIGINT AS events,
       sum(lng_sum) / sum(events) AS lng, sum(lat_sum) / sum(events) AS lat
FROM cells JOIN (SELECT x, y, min(origin) AS origin FROM reached GROUP BY x, y) USING (x, y)
GROUP BY origin
