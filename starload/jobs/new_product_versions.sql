-- uses: star
SELECT cp.batch_id, cp.product_id, cp.product_sk,
       CASE WHEN EXISTS (SELECT 1 FROM cp p2 WHERE p2.product_id = cp.product_id AND p2.idx < cp.idx) THEN 'changed' ELSE 'new' END AS change
FROM cp WHERE NOT EXISTS (SELECT 1 FROM cp p2 WHERE p2.product_sk = cp.product_sk AND p2.idx < cp.idx)
