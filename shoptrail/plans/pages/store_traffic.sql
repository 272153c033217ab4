WITH visits AS (
    SELECT *, count(DISTINCT ts::DATE) OVER (PARTITION BY store_id, user_id) AS days
    FROM requests
    WHERE store_id IS NOT NULL
)
SELECT store_id, count(*) AS visits, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (days >= 2) AS returning_visitors,
       count(*) FILTER (sex = '男') AS male_visits, count(*) FILTER (sex = '女') AS female_visits
FROM visits LEFT JOIN users USING (user_id)
GROUP BY store_id
