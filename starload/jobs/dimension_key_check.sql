-- uses: star
SELECT 'users_sk_repeated' AS check_name, (SELECT count(*) FROM (SELECT user_sk FROM dim_users GROUP BY user_sk HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'products_sk_repeated', (SELECT count(*) FROM (SELECT product_sk FROM dim_products GROUP BY product_sk HAVING count(*) > 1))
UNION ALL SELECT 'products_not_one_current', (SELECT count(*) FROM (SELECT product_id FROM dim_products GROUP BY product_id HAVING count(*) FILTER (WHERE is_current = 1) <> 1))
UNION ALL SELECT 'users_id_repeated', (SELECT count(*) FROM (SELECT user_id FROM dim_users GROUP BY user_id HAVING count(*) > 1))
