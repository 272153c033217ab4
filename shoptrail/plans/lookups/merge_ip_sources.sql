SELECT ip, coalesce(locations.city, listed.city) AS city,
       locations.city AS service_city, listed.city AS list_city,
       CASE WHEN service_city = list_city THEN 'same'
            WHEN service_city <> list_city THEN 'conflict'
            WHEN service_city IS NOT NULL THEN 'service_only'
            ELSE 'list_only' END AS agreement
FROM locations FULL JOIN listed USING (ip)
WHERE ip <> '' AND coalesce(locations.city, listed.city) IS NOT NULL
