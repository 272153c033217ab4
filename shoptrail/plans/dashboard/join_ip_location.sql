SELECT line_id, ip, city, lng, lat FROM logged LEFT JOIN locations USING (ip)
