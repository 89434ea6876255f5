-- uses: star
SELECT u.user_id, count(*) AS orders, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units,
       count(DISTINCT p.product_id) AS distinct_products, min(f.date_sk) AS first_date_sk, max(f.date_sk) AS last_date_sk
FROM facts f JOIN dim_users u USING (user_sk) JOIN dim_products p USING (product_sk) GROUP BY u.user_id
