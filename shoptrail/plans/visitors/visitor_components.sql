WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, ip FROM requests WHERE user_id IS NOT NULL
), private AS (
    SELECT * FROM uses WHERE ip IS NOT NULL QUALIFY count(*) OVER (PARTITION BY ip) <= 10
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM private AS a JOIN private AS b USING (ip)
), reached (user_id, origin) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id) WHERE other > origin
)
SELECT user_id, min(origin) AS component,
       count(*) OVER (PARTITION BY min(origin)) AS component_users
FROM reached
GROUP BY user_id
