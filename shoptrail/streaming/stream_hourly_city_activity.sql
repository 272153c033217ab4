SELECT date_trunc('hour', ts) AS hour_start, city, count(*) AS events,
       count(DISTINCT user_id) AS visitors, count(paid_id) AS payments
FROM timely_requests JOIN locations USING (ip)
WHERE city IS NOT NULL
GROUP BY ALL
