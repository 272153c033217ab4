SELECT topic, time_bucket(INTERVAL 30 SECOND, broker_ts) AS interval_start, count(*) AS records,
       count(*) FILTER (url IS NULL OR length(url) < 4) AS rejected,
       count(*) FILTER (url LIKE '/pay%') AS payments,
       count(*) FILTER (url LIKE '/sea%') AS searches,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, string_split(line, chr(9))[4] AS url FROM messages)
GROUP BY ALL
