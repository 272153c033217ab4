SELECT line_id, user_id, ip, ts, action_url FROM logged WHERE left(action_url, 4) = '/pay'
