SELECT user_id, stored_sex AS sex, users.sex AS sex_bucket, write_id FROM users
