-- uses: star
, drops AS (SELECT CAST(replace(batch_id, '-', '') AS INTEGER) AS from_sk, idx AS drop_idx FROM loadable),
dated AS (SELECT p.*, d.drop_idx FROM priced p ASOF LEFT JOIN drops d ON p.date_sk >= d.from_sk)
SELECT d.order_id, d.date_sk, d.quantity, d.product_id, d.product_sk AS loaded_product_sk,
       pa.product_sk, v.price, CAST(d.quantity * v.price AS DECIMAL(21,0)) AS amount
FROM dated d
ASOF LEFT JOIN prod_app pa ON pa.product_id = d.product_id AND d.drop_idx >= pa.idx
LEFT JOIN dim_products v ON v.product_sk = pa.product_sk
