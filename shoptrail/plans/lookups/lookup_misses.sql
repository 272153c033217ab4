SELECT lookup, missing_key, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'goods' AS lookup, paid_id AS missing_key, ts
    FROM requests ANTI JOIN goods_prices ON paid_id = goods_id
    UNION ALL
    SELECT 'user', user_id, ts FROM requests ANTI JOIN user_profiles USING (user_id)
    UNION ALL
    SELECT 'ip', ip, ts FROM requests ANTI JOIN location_docs USING (ip)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
