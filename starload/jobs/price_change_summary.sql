-- uses: star
, pairs AS (
    SELECT n.idx, n.price_value AS new_price, o.price_value AS old_price
    FROM cp n JOIN cp o ON o.product_id = n.product_id AND o.idx = n.idx - 1
    WHERE n.price_value IS NOT NULL AND o.price_value IS NOT NULL
)
SELECT l.batch_id,
       (SELECT count(*) FROM pairs p WHERE p.idx = l.idx) AS compared,
       (SELECT count(*) FROM pairs p WHERE p.idx = l.idx AND p.new_price <> p.old_price) AS repriced,
       (SELECT avg((new_price - old_price) / old_price) FROM pairs p WHERE p.idx = l.idx AND p.new_price <> p.old_price AND p.old_price > 0) AS avg_change,
       (SELECT max(abs((new_price - old_price) / old_price)) FROM pairs p WHERE p.idx = l.idx AND p.new_price <> p.old_price AND p.old_price > 0) AS max_abs_change
FROM loadable l WHERE l.idx > 1
