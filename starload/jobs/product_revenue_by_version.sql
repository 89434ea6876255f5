-- uses: star
SELECT p.product_sk, p.product_id, p.price, p.is_current,
       (SELECT count(*) FROM facts f WHERE f.product_sk = p.product_sk) AS orders,
       CAST(coalesce((SELECT sum(f.quantity * p.price) FROM facts f WHERE f.product_sk = p.product_sk), 0) AS DECIMAL(38,0)) AS gross_amount
FROM dim_products p
