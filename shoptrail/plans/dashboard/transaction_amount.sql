SELECT amount FROM logged_amount
