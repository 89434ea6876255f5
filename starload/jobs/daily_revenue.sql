-- uses: star
SELECT date_sk, count(*) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,0)) AS gross_amount
FROM priced WHERE date_sk IS NOT NULL GROUP BY date_sk
