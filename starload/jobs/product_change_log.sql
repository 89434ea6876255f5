-- uses: star
, app AS (
    SELECT cp.idx, cp.product_id, cp.product_sk,
           (SELECT p2.product_sk FROM cp p2 WHERE p2.product_id = cp.product_id AND p2.idx < cp.idx ORDER BY p2.idx DESC LIMIT 1) AS prev_sk,
           EXISTS (SELECT 1 FROM cp p2 WHERE p2.product_sk = cp.product_sk AND p2.idx < cp.idx) AS sk_stored
    FROM cp
),
pfirst AS (SELECT product_id, min(idx) AS first_idx FROM cp GROUP BY product_id)
SELECT l.batch_id,
       (SELECT count(*) FROM app a WHERE a.idx = l.idx AND a.prev_sk IS NULL) AS new_products,
       (SELECT count(*) FROM app a WHERE a.idx = l.idx AND a.prev_sk IS NOT NULL AND a.prev_sk <> a.product_sk AND NOT a.sk_stored) AS changed_products,
       (SELECT count(*) FROM app a WHERE a.idx = l.idx AND a.prev_sk IS NOT NULL AND a.prev_sk <> a.product_sk AND a.sk_stored) AS reverted_products,
       (SELECT count(*) FROM app a WHERE a.idx = l.idx AND a.prev_sk = a.product_sk) AS unchanged_products,
       (SELECT count(*) FROM pfirst p WHERE p.first_idx < l.idx
          AND NOT EXISTS (SELECT 1 FROM cp WHERE cp.product_id = p.product_id AND cp.idx = l.idx)) AS absent_products,
       (SELECT count(DISTINCT product_sk) FROM cp WHERE cp.idx <= l.idx) AS versions_after
FROM loadable l
