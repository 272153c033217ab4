WITH dated AS (
    SELECT *, ts::DATE AS event_day,
           min(ts) FILTER (keyword IS NOT NULL) OVER user_day AS first_search
    FROM user_requests
    WINDOW user_day AS (PARTITION BY user_id, ts::DATE)
), judged AS (
    SELECT *, viewed_id IS NOT NULL AND ts >= first_search AS counts_as_view,
           EXISTS (SELECT 1 FROM dated AS pay
                   WHERE pay.user_id = step.user_id AND pay.event_day = step.event_day
                     AND pay.paid_id = step.viewed_id AND pay.ts >= step.ts) AS bought
    FROM dated AS step
)
SELECT event_day, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (keyword IS NOT NULL) AS searched,
       count(DISTINCT user_id) FILTER (counts_as_view) AS viewed,
       count(DISTINCT user_id) FILTER (counts_as_view AND bought) AS paid
FROM judged
GROUP BY event_day
