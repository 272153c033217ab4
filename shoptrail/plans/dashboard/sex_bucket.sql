SELECT user_id, sex,
       CASE WHEN sex = '男' THEN '男' WHEN sex <> '男' THEN '女' END AS sex_bucket, write_id
FROM user_profiles
