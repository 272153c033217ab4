WITH contents AS (
    SELECT DISTINCT user_id, ts::DATE AS day, paid_id AS goods_id
    FROM user_requests
    WHERE paid_id <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY goods_id) AS holding FROM contents
), pairs AS (
    SELECT own.goods_id, other.goods_id AS partner_id, count(*) AS baskets,
           own.holding, other.holding AS partner_holding
    FROM counted AS own JOIN counted AS other USING (user_id, day)
    WHERE own.goods_id <> other.goods_id
    GROUP BY ALL
    HAVING baskets >= 2
)
SELECT goods_id, (row_number() OVER ranking)::INTEGER AS rank,
       partner_id, baskets, baskets / holding AS confidence,
       confidence / partner_holding * (SELECT count(DISTINCT (user_id, day)) FROM contents) AS lift
FROM pairs
WINDOW ranking AS (PARTITION BY goods_id ORDER BY baskets DESC, partner_id DESC)
QUALIFY rank <= 5
