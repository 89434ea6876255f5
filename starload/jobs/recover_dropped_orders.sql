-- uses: star
, prod_first AS (SELECT product_id, min(idx) AS first_idx FROM cp GROUP BY product_id),
retried AS (
    SELECT c.order_sk, c.date_sk, c.user_id, c.product_id, c.order_id, c.discount, c.quantity, c.batch_id,
           CAST(greatest(u.first_idx, p.first_idx) AS INTEGER) AS at_idx
    FROM classified c JOIN user_first u USING (user_id) JOIN prod_first p ON p.product_id = c.product_id
    WHERE c.reason IS NOT NULL
)
SELECT r.order_sk, r.date_sk, md5(CAST(r.user_id AS VARCHAR)) AS user_sk, pa.product_sk, r.order_id, r.discount, r.quantity,
       r.batch_id, l.batch_id AS recovered_at
FROM retried r JOIN loadable l ON l.idx = r.at_idx
ASOF JOIN prod_app pa ON pa.product_id = r.product_id AND r.at_idx >= pa.idx
