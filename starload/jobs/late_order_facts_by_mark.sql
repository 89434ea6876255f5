-- uses: late_lines
SELECT md5(CAST(l.id AS VARCHAR)) AS order_sk, CAST(strftime(l.ordered_at, '%Y%m%d') AS INTEGER) AS date_sk,
       md5(CAST(l.user_id AS VARCHAR)) AS user_sk, pa.product_sk, l.id AS order_id,
       CASE WHEN regexp_full_match(l.discount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(l.discount AS DECIMAL(4,2)) END AS discount,
       CASE WHEN regexp_full_match(l.quantity, '\s*[+-]?\d+\s*') THEN TRY_CAST(l.quantity AS INTEGER) END AS quantity,
       l.batch_id, l.file_path, l.mark AS resolved_at_mark
FROM late l
JOIN user_first u ON u.user_id = l.user_id AND u.first_idx <= l.at_idx
ASOF JOIN prod_app pa ON pa.product_id = l.product_id AND l.at_idx >= pa.idx
