-- The views that the plain SQL of all queries builds on (DuckDB dialect).
WITH requests AS (
    SELECT user_id, ip, action_url,
           make_timestamp(epoch_us(ts)) AS ts,
           make_timestamp(epoch_us(received_at)) AS received_at,
           CASE WHEN action_url LIKE '/sea%' THEN string_split(action_url, '=')[-1] END AS keyword,
           CASE WHEN action_url LIKE '/pay%' THEN string_split(action_url, '/')[-1] END AS paid_id,
           nullif(regexp_extract(action_url, '^/item/([0-9]+)\.html$', 1), '') AS viewed_id,
           nullif(regexp_extract(action_url, '^/store/([0-9]+)$', 1), '') AS store_id
    FROM access_events
), user_requests AS (
    SELECT * FROM requests WHERE user_id IS NOT NULL AND ts IS NOT NULL
), timely_requests AS (
    SELECT * FROM requests WHERE received_at BETWEEN ts AND ts + INTERVAL 600 SECOND
), log_fields AS (
    SELECT *, string_split(line, chr(9)) AS field FROM access_log
), logged AS (
    SELECT line_id, web_host, log_file, field[1] AS user_id, field[2] AS ip,
           CASE WHEN regexp_full_match(field[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                 AND field[3] NOT LIKE '0000%'
                THEN try_strptime(field[3], '%Y-%m-%d %H:%M:%S') END AS ts,
           field[4] AS action_url,
           CASE WHEN field[4] LIKE '/sea%' THEN string_split(field[4], '=')[-1] END AS keyword,
           CASE WHEN field[4] LIKE '/pay%' THEN string_split(field[4], '/')[-1] END AS paid_id
    FROM log_fields
    WHERE length(field[4]) >= 4
), messages AS (
    -- A value that is not UTF-8 is cut into the longest beginnings of byte sequences.
    SELECT topic, shard, msg_offset, msg_value, make_timestamp(epoch_us(broker_ts)) AS broker_ts,
           coalesce(try(decode(msg_value)), array_to_string(list_transform(
               regexp_extract_all(hex(msg_value),
                   '(?:C[2-9A-F]|D.)[89AB].'
                   || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
                   || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'),
               lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS line
    FROM log_messages
), price_writes AS (
    SELECT write_id, goods_id, make_timestamp(epoch_us(written_at)) AS written_at,
           coalesce(number, 0) AS price, number IS NOT NULL AS price_valid
    FROM (
        SELECT *, CASE WHEN regexp_full_match(price, '[+-]?[0-9]+')
                       THEN try_cast(price AS BIGINT) END AS number
        FROM goods_prices
    )
    WHERE goods_id IS NOT NULL
), goods AS (
    SELECT * FROM price_writes QUALIFY write_id = max(write_id) OVER (PARTITION BY goods_id)
), users AS (
    SELECT user_id, write_id, sex AS stored_sex,
           CASE WHEN sex = '男' THEN '男' WHEN sex IS NOT NULL THEN '女' END AS sex
    FROM user_profiles
    WHERE user_id IS NOT NULL
    QUALIFY write_id = max(write_id) OVER (PARTITION BY user_id)
), answer_fields AS (
    SELECT ip, fetch_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           try_cast(doc ->> '$.status' AS INTEGER) AS status,
           doc ->> '$.content.address_detail.province' AS province,
           CASE WHEN json_type(doc, '$.content.address_detail.city') = 'VARCHAR'
                THEN doc ->> '$.content.address_detail.city' END AS full_name,
           try_cast(regexp_extract(doc ->> '$.content.point.x', '^[-+.0-9eE]+$') AS DOUBLE) AS x,
           try_cast(regexp_extract(doc ->> '$.content.point.y', '^[-+.0-9eE]+$') AS DOUBLE) AS y
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM location_docs)
), answers AS (
    SELECT *, nullif(left(full_name, -1), '') AS city,
           CASE WHEN abs(x) <= 180 AND abs(y) <= 85.05112878 THEN x END AS lng,
           CASE WHEN abs(x) <= 180 AND abs(y) <= 85.05112878 THEN y END AS lat
    FROM answer_fields
), locations AS (
    SELECT ip, fetch_id, status, province, city, lng, lat
    FROM answers
    WHERE ip IS NOT NULL
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY ip)
), listed AS (
    SELECT string_split(line, chr(9))[1] AS ip,
           nullif(string_split(line, chr(9))[2], '') AS city,
           line_id
    FROM ip_list
    WHERE ip <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY ip)
), counters AS (
    SELECT metric, entry,
           coalesce(try_cast(regexp_extract(total, '^[+-]?[0-9]+$') AS BIGINT), 0) AS total,
           try_cast(regexp_extract(lng, '^[-+.0-9eE]+$') AS DOUBLE) AS lng,
           try_cast(regexp_extract(lat, '^[-+.0-9eE]+$') AS DOUBLE) AS lat
    FROM stored_counters
), logged_cities AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, city DESC)::INTEGER AS rank,
           city, count(*) AS events,
           first(lng ORDER BY ts DESC NULLS LAST, ip DESC) FILTER (lng IS NOT NULL) AS lng,
           first(lat ORDER BY ts DESC NULLS LAST, ip DESC) FILTER (lat IS NOT NULL) AS lat
    FROM logged JOIN locations USING (ip)
    WHERE city IS NOT NULL
    GROUP BY city
), logged_keywords AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, keyword DESC)::INTEGER AS rank,
           keyword, count(*) AS searches
    FROM logged
    WHERE keyword IS NOT NULL
    GROUP BY keyword
), logged_sexes AS (
    SELECT rank, sex, count(line_id) AS events
    FROM (VALUES (1, '男'), (2, '女')) AS sexes (rank, sex)
    LEFT JOIN (logged JOIN users USING (user_id)) USING (sex)
    GROUP BY rank, sex
), logged_amount AS (
    SELECT coalesce(sum(price), 0)::BIGINT AS amount FROM logged JOIN goods ON paid_id = goods_id
), consumed AS (
    SELECT field[1] AS user_id, field[2] AS ip,
           CASE WHEN regexp_full_match(field[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                 AND field[3] NOT LIKE '0000%'
                THEN try_strptime(field[3], '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN field[4] LIKE '/sea%' THEN string_split(field[4], '=')[-1] END AS keyword,
           CASE WHEN field[4] LIKE '/pay%' THEN string_split(field[4], '/')[-1] END AS paid_id
    FROM (SELECT topic, string_split(line, chr(9)) AS field FROM messages)
    WHERE topic IN ('shop_web', 'shop_app') AND length(field[4]) >= 4
), topic_totals AS (
    SELECT metric, entry, sum(share)::BIGINT AS total
    FROM (
        SELECT 'city', city, 1 FROM consumed JOIN locations USING (ip)
        UNION ALL SELECT 'sex', sex, 1 FROM consumed JOIN users USING (user_id)
        UNION ALL SELECT 'keyword', keyword, 1 FROM consumed
        UNION ALL SELECT 'amount', '', price FROM consumed JOIN goods ON paid_id = goods_id
        UNION ALL SELECT 'amount', '', 0
    ) AS shares (metric, entry, share)
    WHERE entry IS NOT NULL
    GROUP BY ALL
)
