-- uses: star
, added AS (
    SELECT batch_id, date_sk, count(*) AS orders, coalesce(sum(quantity), 0) AS units, coalesce(sum(quantity * price), 0) AS amount
    FROM priced WHERE date_sk IS NOT NULL GROUP BY batch_id, date_sk
),
running AS (
    SELECT *, sum(orders) OVER w AS o, sum(units) OVER w AS u, sum(amount) OVER w AS a, row_number() OVER w AS place
    FROM added WINDOW w AS (PARTITION BY date_sk ORDER BY batch_id)
)
SELECT batch_id, date_sk, CAST(o - orders AS BIGINT) AS orders_before, CAST(o AS BIGINT) AS orders_after,
       CAST(u - units AS BIGINT) AS units_before, CAST(u AS BIGINT) AS units_after,
       CAST(a - amount AS DECIMAL(38,0)) AS amount_before, CAST(a AS DECIMAL(38,0)) AS amount_after
FROM running WHERE place > 1
