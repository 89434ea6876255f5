-- uses: star
, exact AS (
    SELECT product_sk, CAST(round(TRY_CAST(first(price_value ORDER BY idx) AS DECIMAL(18,6)), 3) AS DECIMAL(12,3)) AS full_price FROM cp GROUP BY product_sk
),
months AS (
    SELECT CAST(date_sk // 10000 AS INTEGER) AS year, CAST(date_sk // 100 % 100 AS INTEGER) AS month,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
           CAST(coalesce(sum(quantity * full_price), 0) AS DECIMAL(38,3)) AS gross_full,
           CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,0)) AS gross_stored
    FROM priced JOIN exact USING (product_sk) WHERE date_sk IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(gross_stored - gross_full AS DECIMAL(38,3)) AS difference FROM months
