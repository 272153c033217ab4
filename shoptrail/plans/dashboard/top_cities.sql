SELECT rank, city, events FROM logged_cities WHERE rank <= 5
