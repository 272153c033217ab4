SELECT line_id, user_id, ip, ts, action_url FROM logged
