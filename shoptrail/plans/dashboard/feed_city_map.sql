SELECT rank, city, lat, lng, 1 AS value, 1 AS type FROM logged_cities WHERE lng IS NOT NULL
