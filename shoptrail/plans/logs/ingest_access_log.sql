SELECT line_id, user_id, ip, ts, action_url, ts::DATE AS event_day FROM logged
