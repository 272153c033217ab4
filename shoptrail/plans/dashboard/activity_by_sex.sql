SELECT max(events) FILTER (sex = '男') AS male, max(events) FILTER (sex = '女') AS female
FROM logged_sexes
