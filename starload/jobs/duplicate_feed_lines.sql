SELECT file_path, lines, extra_copies FROM (
    SELECT file_path, sum(n) AS lines, CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
    FROM (SELECT file_path, count(*) AS n FROM order_feed GROUP BY id, created_at, user_id, product_id, discount, quantity, batch_id, file_path) GROUP BY file_path
) WHERE extra_copies > 0
