SELECT keyword, searches FROM logged_keywords
