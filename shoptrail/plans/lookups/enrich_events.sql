SELECT user_id, ip, ts, action_url, keyword, paid_id AS goods_id, price, sex, city
FROM requests
LEFT JOIN users USING (user_id)
LEFT JOIN locations USING (ip)
LEFT JOIN goods ON paid_id = goods.goods_id
