SELECT row_number() OVER (ORDER BY count(*) DESC, city DESC) AS rank, city, count(*) AS events,
       count(DISTINCT user_id) AS visitors, count(*) / sum(count(*)) OVER () AS share
FROM requests JOIN locations USING (ip)
WHERE city IS NOT NULL
GROUP BY city
