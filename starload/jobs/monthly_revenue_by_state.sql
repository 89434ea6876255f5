-- uses: star
SELECT CAST(f.date_sk // 10000 AS INTEGER) AS year, CAST(f.date_sk // 100 % 100 AS INTEGER) AS month, u.state,
       count(*) AS orders, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(f.quantity * f.price), 0) AS DECIMAL(38,0)) AS gross_amount,
       count(DISTINCT f.user_sk) AS buyers
FROM priced f JOIN dim_users u USING (user_sk)
WHERE f.date_sk IS NOT NULL
GROUP BY ALL
