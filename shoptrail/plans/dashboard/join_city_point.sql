SELECT rank, city, events, lng, lat FROM logged_cities WHERE lng IS NOT NULL
