-- uses: star
SELECT CAST(date_sk // 10000 AS INTEGER) AS year, CAST(date_sk // 100 % 100 AS INTEGER) AS month,
       count(*) AS orders, count(discount) AS discounted, CAST(avg(discount) AS DOUBLE) AS avg_discount
FROM facts WHERE date_sk IS NOT NULL GROUP BY ALL
