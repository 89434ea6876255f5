-- uses: star
SELECT order_sk, date_sk, user_sk, product_sk, order_id, discount, quantity FROM facts
