SELECT access_log.web_host, access_log.log_file,
       count(action_url) AS valid,
       count(*) - count(action_url) AS rejected,
       count(city) AS with_city,
       count(action_url) FILTER (city IS NULL) AS without_city,
       count(sex) AS with_sex,
       count(action_url) FILTER (sex IS NULL) AS without_sex,
       count(paid_id) AS payments,
       count(paid_id) FILTER (goods_id IS NULL) AS unpriced
FROM access_log
LEFT JOIN logged USING (line_id)
LEFT JOIN locations USING (ip)
LEFT JOIN users USING (user_id)
LEFT JOIN goods ON paid_id = goods_id
GROUP BY ALL
