SELECT rank, keyword, searches FROM logged_keywords WHERE rank <= 7
