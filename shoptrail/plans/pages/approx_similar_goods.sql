WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY viewed_id) AS viewers
    FROM (SELECT DISTINCT viewed_id, user_id FROM requests)
    WHERE viewed_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY viewers >= 5
)
SELECT a.viewed_id AS goods_a, b.viewed_id AS goods_b, count(*) AS shared_viewers,
       count(*) / (a.viewers + b.viewers - count(*)) AS similarity
FROM audiences AS a JOIN audiences AS b USING (user_id)
WHERE a.viewed_id < b.viewed_id
GROUP BY a.viewed_id, b.viewed_id, a.viewers, b.viewers
HAVING similarity >= 0.3
