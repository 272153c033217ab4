SELECT '' AS name, amount AS value FROM logged_amount
