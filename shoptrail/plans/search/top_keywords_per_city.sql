SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, keyword DESC)::INTEGER AS rank,
       keyword, count(*) AS searches, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM requests JOIN locations USING (ip)
WHERE keyword IS NOT NULL AND city IS NOT NULL
GROUP BY city, keyword
QUALIFY rank <= 7
