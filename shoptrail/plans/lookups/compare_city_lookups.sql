SELECT lookup, coalesce(found, '') AS city, count(*) AS events,
       CASE WHEN found IS NOT NULL THEN row_number() OVER (
           PARTITION BY lookup ORDER BY found IS NULL, count(*) DESC, found DESC) END AS rank
FROM (
    SELECT unnest(['service', 'list', 'merged']) AS lookup,
           unnest([service.city, listed.city, coalesce(service.city, listed.city)]) AS found
    FROM logged
    LEFT JOIN (FROM locations WHERE ip <> '') AS service USING (ip)
    LEFT JOIN listed USING (ip)
)
GROUP BY lookup, found
