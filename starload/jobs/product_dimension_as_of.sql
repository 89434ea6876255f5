-- uses: star
, cp_asof AS (SELECT * FROM cp WHERE batch_id <= '2024-10-01'),
latest_asof AS (
    SELECT product_id, product_sk AS current_sk
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY idx DESC) AS rn FROM cp_asof) WHERE rn = 1
)
SELECT v.product_sk, v.product_id, v.price, v.title, v.category, v.vendor, v.created_at,
       CAST(CASE WHEN v.product_sk = l.current_sk THEN 1 ELSE 0 END AS INTEGER) AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY product_sk ORDER BY idx) AS rn FROM cp_asof) v
JOIN latest_asof l USING (product_id)
WHERE v.rn = 1
