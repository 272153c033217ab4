WITH counts AS (
    SELECT keyword, count(*) AS searches FROM requests WHERE keyword IS NOT NULL GROUP BY keyword
), shortened AS (
    SELECT *, left(keyword, place - 1) || substr(keyword, place + 1) AS rest
    FROM (SELECT *, unnest(range(1, length(keyword) + 1)) AS place FROM counts)
), edits (keyword, searches, suggestion, suggestion_searches) AS (
    SELECT a.keyword, a.searches, b.keyword, b.searches
    FROM shortened AS a JOIN shortened AS b USING (place, rest)
    UNION
    SELECT a.keyword, a.searches, b.keyword, b.searches
    FROM shortened AS a JOIN counts AS b ON a.rest = b.keyword
    UNION
    SELECT a.keyword, a.searches, b.keyword, b.searches
    FROM counts AS a JOIN shortened AS b ON a.keyword = b.rest
)
SELECT *
FROM edits
WHERE length(keyword) >= 3 AND suggestion_searches >= 10 * searches
QUALIFY row_number() OVER (
    PARTITION BY keyword ORDER BY suggestion_searches DESC, suggestion DESC) = 1
