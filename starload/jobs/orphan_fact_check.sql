-- uses: star
SELECT order_sk, 'user' AS missing FROM facts WHERE user_sk NOT IN (SELECT user_sk FROM dim_users)
UNION ALL SELECT order_sk, 'product' FROM facts WHERE product_sk NOT IN (SELECT product_sk FROM dim_products)
UNION ALL SELECT order_sk, 'date' FROM facts WHERE date_sk IS NOT NULL AND date_sk NOT IN (SELECT date_sk FROM calendar)
