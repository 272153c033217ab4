SELECT goods_id, price, price_valid, write_id FROM goods
