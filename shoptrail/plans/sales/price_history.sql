WITH marked AS (
    SELECT *,
           price IS DISTINCT FROM lag(price) OVER (PARTITION BY goods_id ORDER BY write_id) AS new
    FROM price_writes
), numbered AS (
    SELECT *, (count(*) FILTER (new) OVER (PARTITION BY goods_id ORDER BY write_id))::INT AS period
    FROM marked
), periods AS (
    SELECT goods_id, period, price, count(*) AS writes, arg_min(written_at, write_id) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY goods_id ORDER BY period) AS valid_to FROM periods
