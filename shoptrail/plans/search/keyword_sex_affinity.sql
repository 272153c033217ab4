WITH counts AS (
    SELECT keyword, count(*) FILTER (sex = '男') AS m, count(*) FILTER (sex = '女') AS f
    FROM requests JOIN users USING (user_id)
    WHERE keyword IS NOT NULL
    GROUP BY keyword
)
SELECT keyword, m AS male_searches, f AS female_searches,
       (m + 0.5) / (sum(m) OVER () - m + 0.5)
           / ((f + 0.5) / (sum(f) OVER () - f + 0.5)) AS odds_ratio
FROM counts
QUALIFY m + f >= 10
