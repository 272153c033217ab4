SELECT rank, events::VARCHAR AS value, city AS content FROM logged_cities WHERE rank <= 5
