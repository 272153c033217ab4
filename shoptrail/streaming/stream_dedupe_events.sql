SELECT DISTINCT user_id, ip, ts, action_url FROM timely_requests
