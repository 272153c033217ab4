WITH placed AS (
    SELECT keyword,
           time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM timely_requests
    WHERE keyword IS NOT NULL
)
SELECT window_start, (row_number() OVER ranking)::INTEGER AS rank, keyword, count(*) AS searches
FROM placed
GROUP BY window_start, keyword
WINDOW ranking AS (PARTITION BY window_start ORDER BY count(*) DESC, keyword DESC)
QUALIFY rank <= 7
