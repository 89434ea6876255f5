-- uses: star
, cur AS (
    -- the current version of every product after every batch from its first appearance
    SELECT l.idx, l.batch_id, p.product_id,
           (SELECT cp.product_sk FROM cp WHERE cp.product_id = p.product_id AND cp.idx <= l.idx ORDER BY cp.idx DESC LIMIT 1) AS sk
    FROM (SELECT product_id, min(idx) AS first_idx FROM cp GROUP BY product_id) p
    JOIN loadable l ON l.idx >= p.first_idx
),
runs AS (
    SELECT *, CASE WHEN lag(sk) OVER (PARTITION BY product_id ORDER BY idx) IS DISTINCT FROM sk THEN 1 ELSE 0 END AS starts
    FROM cur
),
starts AS (
    SELECT product_id, sk, batch_id AS valid_from, lead(batch_id) OVER (PARTITION BY product_id ORDER BY idx) AS valid_to
    FROM runs WHERE starts = 1
)
SELECT s.sk AS product_sk, s.valid_from, s.valid_to, s.product_id, d.price
FROM starts s JOIN dim_products d ON d.product_sk = s.sk
