WITH dated AS (
    SELECT *, ts::DATE AS event_day, received_at::DATE AS arrival FROM requests WHERE ts IS NOT NULL
)
SELECT event_day, load_day, count(DISTINCT arrival)::INTEGER AS revision,
       count(*) FILTER (arrival = load_day) AS added_events, count(*) AS events,
       count(paid_id) AS payments, count(DISTINCT user_id) AS visitors
FROM (SELECT DISTINCT event_day, arrival AS load_day FROM dated) JOIN dated USING (event_day)
WHERE arrival <= load_day
GROUP BY ALL
