WITH paid AS (
    SELECT user_id, price, coalesce(city, '') AS place, coalesce(sex, '') AS bucket
    FROM requests
    LEFT JOIN users USING (user_id)
    LEFT JOIN locations USING (ip)
    LEFT JOIN goods ON paid_id = goods_id
    WHERE paid_id IS NOT NULL
)
SELECT ['city_sex', 'city', 'sex', 'all'][grouping(place, bucket) + 1] AS grain,
       coalesce(place, '*') AS city, coalesce(bucket, '*') AS sex, count(*) AS payments,
       count(DISTINCT user_id) AS buyers, coalesce(sum(price), 0)::BIGINT AS amount
FROM paid
GROUP BY CUBE (place, bucket)
HAVING count(*) > 0
