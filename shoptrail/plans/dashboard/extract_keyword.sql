SELECT line_id, action_url, keyword FROM logged WHERE keyword IS NOT NULL
