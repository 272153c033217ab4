SELECT line_id, user_id, sex FROM logged LEFT JOIN users USING (user_id)
