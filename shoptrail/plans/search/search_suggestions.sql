WITH popular AS (
    SELECT keyword, count(DISTINCT user_id) AS searchers
    FROM requests
    GROUP BY keyword
    HAVING searchers >= 2
), offers AS (
    SELECT DISTINCT left(keyword, unnest(range(1, 11))) AS typed, keyword, searchers
    FROM popular
    WHERE keyword <> ''
)
SELECT typed,
       row_number() OVER (PARTITION BY typed ORDER BY searchers DESC, keyword DESC)::INT AS rank,
       keyword, searchers
FROM offers
QUALIFY rank <= 7
