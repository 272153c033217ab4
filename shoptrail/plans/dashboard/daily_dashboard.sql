SELECT event_day, count(*) AS events, count(DISTINCT user_id) AS visitors,
       count(keyword) AS searches, count(paid_id) AS payments,
       coalesce(sum(price), 0)::BIGINT AS amount,
       (sum(coalesce(sum(price), 0)) OVER (ORDER BY event_day))::BIGINT AS running_amount,
       count(*) FILTER (sex = '男') AS male_events,
       count(*) FILTER (sex = '女') AS female_events
FROM (SELECT *, ts::DATE AS event_day FROM requests WHERE ts IS NOT NULL)
LEFT JOIN users USING (user_id)
LEFT JOIN goods ON paid_id = goods_id
GROUP BY event_day
