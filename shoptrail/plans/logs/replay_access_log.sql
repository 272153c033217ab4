SELECT action_id,
       concat(user_id, chr(9), ip, chr(9),
              strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:%M:%S'), chr(9),
              CASE action_kind WHEN 'search' THEN '/search?keyword=' || argument
                               WHEN 'item' THEN '/item/' || argument || '.html'
                               ELSE '/' || action_kind || '/' || argument END) AS line
FROM replay_actions
WHERE action_kind IN ('search', 'item', 'store', 'pay')
  AND argument IS NOT NULL
  AND NOT regexp_matches(concat(user_id, ip, argument), '[\t\n\r]')
