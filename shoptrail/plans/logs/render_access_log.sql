WITH judged AS (
    SELECT *,
           CASE action_kind WHEN 'search' THEN '/search?keyword=' || argument
                            WHEN 'item' THEN '/item/' || argument || '.html'
                            WHEN 'store' THEN '/store/' || argument
                            WHEN 'pay' THEN '/pay/' || argument END AS url,
           CASE WHEN argument IS NULL THEN 'no_argument'
                WHEN url IS NULL THEN 'unknown_kind'
                WHEN regexp_matches(concat(user_id, ip, argument), '[\t\n\r]')
                THEN 'holds_separator' END AS reason,
           strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:%M:%S') AS clock
    FROM replay_actions
)
SELECT action_id,
       if(reason IS NULL, concat(user_id, chr(9), ip, chr(9), clock, chr(9), url), NULL) AS line,
       reason
FROM judged
