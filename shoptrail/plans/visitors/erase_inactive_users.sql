SELECT if(erased, NULL, user_id) AS user_id, if(erased, NULL, ip) AS ip,
       ts, action_url, received_at, sex, city, erased
FROM (
    SELECT *, if(user_id IS NULL, received_at < TIMESTAMP '2024-03-18', user_id NOT IN (
        SELECT user_id
        FROM (SELECT user_id, received_at FROM requests
              UNION ALL SELECT user_id, make_timestamp(epoch_us(written_at)) FROM user_profiles)
        WHERE user_id IS NOT NULL AND received_at >= TIMESTAMP '2024-03-18')) AS erased
    FROM requests
)
LEFT JOIN users USING (user_id)
LEFT JOIN locations USING (ip)
