SELECT city, events FROM logged_cities
