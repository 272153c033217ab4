SELECT city, lng, lat FROM logged_cities WHERE lng IS NOT NULL
