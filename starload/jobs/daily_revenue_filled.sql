-- uses: star
, daily AS (
    SELECT date_sk, count(*) AS orders, coalesce(sum(quantity), 0) AS units, coalesce(sum(quantity * price), 0) AS gross
    FROM priced WHERE date_sk IS NOT NULL GROUP BY date_sk
)
SELECT c.date_, c.date_sk, CAST(coalesce(d.orders, 0) AS BIGINT) AS orders, CAST(coalesce(d.units, 0) AS BIGINT) AS units,
       CAST(coalesce(d.gross, 0) AS DECIMAL(38,0)) AS gross_amount,
       CAST(sum(coalesce(d.gross, 0)) OVER (ORDER BY c.date_sk) AS DECIMAL(38,0)) AS running_amount
FROM calendar c LEFT JOIN daily d USING (date_sk)
