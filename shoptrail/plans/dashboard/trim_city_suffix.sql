SELECT full_name, city, count(*) AS answers FROM answers GROUP BY ALL
