WITH editions AS (
    SELECT load_day, row_number() OVER (ORDER BY load_day) AS edition
    FROM (SELECT DISTINCT received_at::DATE AS load_day FROM requests)
), entries AS (
    SELECT received_at::DATE AS arrival, 'citysort' AS feed, city AS entry
    FROM requests JOIN locations USING (ip)
    UNION ALL
    SELECT received_at::DATE, 'searchhot', keyword FROM requests
), ranked AS (
    SELECT load_day, edition, feed, entry, count(*) AS total,
           row_number() OVER (PARTITION BY load_day, feed ORDER BY total DESC, entry DESC) AS place
    FROM editions JOIN entries ON arrival <= load_day
    WHERE entry IS NOT NULL
    GROUP BY load_day, edition, feed, entry
    QUALIFY place <= if(feed = 'citysort', 5, 7)
)
SELECT now.load_day, now.feed, now.place::INTEGER AS rank, now.entry, now.total,
       earlier.place::INTEGER AS previous_rank
FROM ranked AS now
LEFT JOIN ranked AS earlier
    ON earlier.edition = now.edition - 1 AND earlier.feed = now.feed AND earlier.entry = now.entry
