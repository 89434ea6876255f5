-- uses: star
SELECT f.order_id, c.date_, c.year, c.month, c.day_of_week, u.user_id, u.city, u.state, p.product_id, p.title,
       p.category, p.vendor, p.price, f.quantity, f.discount, CAST(f.quantity * p.price AS DECIMAL(21,0)) AS amount
FROM facts f LEFT JOIN dim_users u USING (user_sk) LEFT JOIN dim_products p USING (product_sk) LEFT JOIN calendar c USING (date_sk)
