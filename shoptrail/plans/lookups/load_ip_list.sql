SELECT ip, city, line_id FROM listed
