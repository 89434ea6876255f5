-- uses: star
SELECT CAST(row_number() OVER (ORDER BY gross_amount DESC, product_id) AS INTEGER) AS product_rank, product_id, gross_amount, units
FROM (SELECT product_id, CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,0)) AS gross_amount,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
      FROM priced GROUP BY product_id)
QUALIFY product_rank <= 10
