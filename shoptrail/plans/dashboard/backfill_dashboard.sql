SELECT 'citysort' AS feed, rank, city AS entry, events AS total FROM logged_cities WHERE rank <= 5
UNION ALL
SELECT 'searchhot', rank, keyword, searches FROM logged_keywords WHERE rank <= 7
UNION ALL
SELECT 'sexratio', rank, sex, events FROM logged_sexes
UNION ALL
SELECT 'transactionamount', 1, '', amount FROM logged_amount
