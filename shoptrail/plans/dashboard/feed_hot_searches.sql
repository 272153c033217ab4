SELECT rank, keyword AS x, searches::VARCHAR AS y FROM logged_keywords WHERE rank <= 7
