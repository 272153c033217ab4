SELECT ip, fetch_id, status, province, city, lng, lat FROM answers
