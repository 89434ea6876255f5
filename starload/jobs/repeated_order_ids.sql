SELECT id AS order_id, count(*) AS lines, count(DISTINCT batch_id) AS batches,
       count(DISTINCT row(created_at, user_id, product_id, discount, quantity)) AS variants
FROM order_feed GROUP BY id HAVING count(*) >= 2
