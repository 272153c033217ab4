SELECT guest.ip, guest.ts, guest.action_url,
       CASE count(DISTINCT witness.user_id)
           WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
       CASE WHEN outcome = 'matched' THEN min(witness.user_id) END AS user_id
FROM (SELECT *, row_number() OVER () AS number FROM requests WHERE user_id IS NULL) AS guest
LEFT JOIN user_requests AS witness
    ON witness.ip = guest.ip
    AND witness.ts BETWEEN guest.ts - INTERVAL 1800 SECOND AND guest.ts + INTERVAL 1800 SECOND
GROUP BY number, guest.ip, guest.ts, guest.action_url
