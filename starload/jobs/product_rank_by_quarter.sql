-- uses: star
, q AS (
    SELECT CAST(date_sk // 10000 AS INTEGER) AS year, CAST((date_sk // 100 % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
           product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
    FROM priced WHERE date_sk IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY year, quarter ORDER BY units DESC) AS INTEGER) AS units_rank FROM q)
SELECT r.year, r.quarter, r.product_id, r.units, r.units_rank, p.units_rank AS prev_rank
FROM r LEFT JOIN r p ON p.product_id = r.product_id
     AND p.year * 4 + p.quarter = r.year * 4 + r.quarter - 1
