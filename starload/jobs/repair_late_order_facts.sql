-- uses: late_lines
, loaded AS (
    SELECT l.*, pa.product_sk AS product_sk_before, b.idx AS own_idx
    FROM late l JOIN loadable b USING (batch_id)
    JOIN user_first u ON u.user_id = l.user_id AND u.first_idx <= l.at_idx
    ASOF JOIN prod_app pa ON pa.product_id = l.product_id AND l.at_idx >= pa.idx
),
again AS (
    SELECT l.*, CASE WHEN u.user_id IS NOT NULL THEN pa.product_sk END AS own_sk
    FROM loaded l LEFT JOIN user_first u ON u.user_id = l.user_id AND u.first_idx <= l.own_idx
    ASOF LEFT JOIN prod_app pa ON pa.product_id = l.product_id AND l.own_idx >= pa.idx
)
SELECT id AS order_id, batch_id, file_path, product_sk_before, own_sk AS product_sk,
       CASE WHEN own_sk IS NULL THEN 'removed' WHEN own_sk <> product_sk_before THEN 'rekeyed' ELSE 'kept' END AS action
FROM again
