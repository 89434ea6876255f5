-- uses: star
, prev AS (
    SELECT cp.batch_id, cp.idx, cp.product_id, cp.product_sk,
           (SELECT p2.product_sk FROM cp p2 WHERE p2.product_id = cp.product_id AND p2.idx < cp.idx ORDER BY p2.idx DESC LIMIT 1) AS prev_sk
    FROM cp
)
SELECT batch_id, product_id, prev_sk AS product_sk FROM prev WHERE prev_sk IS NOT NULL AND prev_sk <> product_sk
