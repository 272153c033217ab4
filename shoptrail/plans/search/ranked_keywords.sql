SELECT row_number() OVER ranking AS rank, keyword, searches,
       sum(searches) OVER ranking / sum(searches) OVER () AS cumulative_share
FROM (SELECT keyword, count(*) AS searches FROM requests WHERE keyword IS NOT NULL GROUP BY keyword)
WINDOW ranking AS (ORDER BY searches DESC, keyword DESC)
