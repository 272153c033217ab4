WITH terms AS (
    SELECT DISTINCT
           translate(keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM keyword_list
    WHERE keyword <> ''
), searched AS (
    SELECT user_id,
           translate(keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM requests
    WHERE keyword IS NOT NULL
)
SELECT term, count(folded) AS searches, count(*) FILTER (folded = term) AS exact_searches,
       count(DISTINCT user_id) AS searchers
FROM terms LEFT JOIN searched ON contains(folded, term)
GROUP BY term
