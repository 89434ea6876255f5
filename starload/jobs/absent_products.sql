-- uses: star
, pfirst AS (SELECT product_id, min(idx) AS first_idx FROM cp GROUP BY product_id)
SELECT l.batch_id, p.product_id,
       (SELECT count(DISTINCT product_sk) FROM cp WHERE cp.product_id = p.product_id AND cp.idx < l.idx) AS versions,
       (SELECT cp.product_sk FROM cp WHERE cp.product_id = p.product_id AND cp.idx < l.idx ORDER BY cp.idx DESC LIMIT 1) AS current_sk
FROM pfirst p JOIN loadable l ON l.idx > p.first_idx
WHERE NOT EXISTS (SELECT 1 FROM cp WHERE cp.product_id = p.product_id AND cp.idx = l.idx)
