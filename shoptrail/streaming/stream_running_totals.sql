WITH shares (metric, entry, share) AS (
    SELECT 'city', city, 1 FROM requests JOIN locations USING (ip)
    UNION ALL SELECT 'sex', sex, 1 FROM requests JOIN users USING (user_id)
    UNION ALL SELECT 'keyword', keyword, 1 FROM requests
    UNION ALL SELECT 'amount', '', price FROM requests JOIN goods ON paid_id = goods_id
    UNION ALL SELECT 'amount', '', 0
)
SELECT metric, entry, sum(share)::BIGINT AS total FROM shares WHERE entry IS NOT NULL GROUP BY ALL
