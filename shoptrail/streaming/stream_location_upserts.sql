WITH usable AS (
    SELECT ip, city, fetch_id, fetched_at
    FROM answers
    WHERE city IS NOT NULL
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY ip)
)
SELECT ip, usable.city, usable.fetch_id, fetched_at, locations.city IS NULL AS needs_refetch
FROM locations LEFT JOIN usable USING (ip)
