SELECT line_id, action_url, paid_id AS goods_id FROM logged WHERE paid_id IS NOT NULL
