WITH located AS (
    SELECT ip, city, regexp_extract(ip, '^(\d+\.\d+\.\d+)\.\d+$', 1) AS network
    FROM locations
    WHERE city IS NOT NULL
), unlocated AS (
    SELECT ip, regexp_extract(ip, '^(\d+\.\d+\.\d+)\.\d+$', 1) AS network, count(*) AS events
    FROM requests ANTI JOIN located USING (ip)
    GROUP BY ip
)
SELECT unlocated.ip, city, count(*) AS votes,
       (sum(count(*)) OVER (PARTITION BY unlocated.ip))::BIGINT AS neighbours, events
FROM unlocated JOIN located USING (network)
WHERE network <> ''
GROUP BY unlocated.ip, city, events
QUALIFY row_number() OVER (PARTITION BY unlocated.ip ORDER BY votes DESC, city DESC) = 1
