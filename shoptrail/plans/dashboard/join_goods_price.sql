SELECT line_id, paid_id AS goods_id, price
FROM logged LEFT JOIN goods ON paid_id = goods.goods_id
WHERE paid_id IS NOT NULL
