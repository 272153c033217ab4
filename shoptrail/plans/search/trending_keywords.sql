WITH daily AS (
    SELECT ts::DATE AS event_day, keyword, count(*) AS searches
    FROM requests
    WHERE ts IS NOT NULL AND keyword IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(past.searches, 0) AS previous_searches,
           (today.searches + 1) / (previous_searches + 1) AS growth
    FROM daily AS today
    LEFT JOIN daily AS past ON past.keyword = today.keyword AND past.event_day = today.event_day - 1
)
SELECT event_day, (row_number() OVER ranking)::INTEGER AS rank,
       keyword, searches, previous_searches, growth
FROM compared
WHERE searches >= 3 AND growth > 1
WINDOW ranking AS (PARTITION BY event_day ORDER BY growth DESC, searches DESC, keyword DESC)
QUALIFY rank <= 7
