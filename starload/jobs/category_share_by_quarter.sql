-- uses: star
, q AS (
    SELECT CAST(date_sk // 10000 AS INTEGER) AS year, CAST((date_sk // 100 % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
           category, CAST(sum(quantity) AS BIGINT) AS units
    FROM priced WHERE date_sk IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT year, quarter, category, units, CAST(units AS DOUBLE) / sum(units) OVER (PARTITION BY year, quarter) AS share
FROM q WHERE units > 0
