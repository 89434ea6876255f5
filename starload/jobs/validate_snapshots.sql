-- uses: star
SELECT batch_id, 'users' AS feed, count(*) AS snapshot_rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
       (SELECT count(*) FROM (SELECT id FROM user_snapshots s2 WHERE s2.batch_id = s.batch_id AND id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) = count(DISTINCT id) AS accepted
FROM user_snapshots s GROUP BY batch_id
UNION ALL
SELECT batch_id, 'products', count(*), count(*) FILTER (WHERE id IS NULL),
       (SELECT count(*) FROM (SELECT id FROM product_snapshots s2 WHERE s2.batch_id = s.batch_id AND id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
       count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) = count(DISTINCT id)
FROM product_snapshots s GROUP BY batch_id
