WITH changes (metric, entry, opening, added) AS (
    SELECT metric, entry, total, 0 FROM counters
    UNION ALL SELECT 'city', city, 0, 1 FROM requests JOIN locations USING (ip)
    UNION ALL SELECT 'sex', sex, 0, 1 FROM requests JOIN users USING (user_id)
    UNION ALL SELECT 'keyword', keyword, 0, 1 FROM requests
    UNION ALL SELECT 'amount', '', 0, price FROM requests JOIN goods ON paid_id = goods_id
    UNION ALL SELECT 'amount', '', 0, 0
)
SELECT metric, entry, sum(opening)::BIGINT AS opening, sum(added)::BIGINT AS added,
       sum(opening + added)::BIGINT AS total
FROM changes
WHERE entry IS NOT NULL
GROUP BY metric, entry
