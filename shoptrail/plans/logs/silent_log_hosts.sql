WITH minutes AS (
    SELECT web_host, date_trunc('minute', try_strptime(field[3], '%Y-%m-%d %H:%M:%S')) AS minute,
           count(*) AS lines
    FROM (SELECT web_host, string_split(line, chr(9)) AS field FROM fleet_log)
    WHERE length(field[4]) >= 4 AND regexp_full_match(field[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
      AND minute >= TIMESTAMP '2000-01-01'
    GROUP BY ALL
), silences AS (
    SELECT web_host, minute + INTERVAL 1 MINUTE AS silent_from,
           lead(minute) OVER (PARTITION BY web_host ORDER BY minute) AS silent_until,
           sum(lines) OVER (PARTITION BY web_host) AS own, sum(lines) OVER () AS whole
    FROM minutes
)
SELECT silences.web_host, silent_from, silent_until, sum(lines)::BIGINT AS other_lines,
       other_lines * (own / (whole - own)) AS expected_lines
FROM silences JOIN minutes
    ON minute >= silent_from AND minute < coalesce(silent_until, 'infinity')
GROUP BY silences.web_host, silent_from, silent_until, own, whole
HAVING expected_lines >= 30
