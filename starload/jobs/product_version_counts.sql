-- uses: star
, cur AS (
    SELECT l.idx, p.product_id,
           (SELECT cp.product_sk FROM cp WHERE cp.product_id = p.product_id AND cp.idx <= l.idx ORDER BY cp.idx DESC LIMIT 1) AS sk
    FROM (SELECT product_id, min(idx) AS first_idx FROM cp GROUP BY product_id) p
    JOIN loadable l ON l.idx >= p.first_idx
),
runs AS (
    SELECT product_id, count(*) FILTER (WHERE starts) AS current_runs FROM (
        SELECT product_id, lag(sk) OVER (PARTITION BY product_id ORDER BY idx) IS DISTINCT FROM sk AS starts FROM cur
    ) GROUP BY product_id
)
SELECT d.product_id, count(DISTINCT d.product_sk) AS versions, max(r.current_runs) AS current_runs,
       (SELECT min(batch_id) FROM cp WHERE cp.product_id = d.product_id) AS first_batch,
       (SELECT max(batch_id) FROM cp WHERE cp.product_id = d.product_id) AS last_batch,
       (SELECT max(idx) - min(idx) + 1 - count(*) FROM cp WHERE cp.product_id = d.product_id) AS missing_batches
FROM dim_products d JOIN runs r USING (product_id)
GROUP BY d.product_id
