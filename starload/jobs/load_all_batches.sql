-- uses: star
SELECT l.batch_id,
       (SELECT count(*) FROM facts f WHERE f.batch_id = l.batch_id) AS fact_rows,
       (SELECT count(*) FROM classified c WHERE c.batch_id = l.batch_id AND c.reason IS NOT NULL) AS dropped_orders,
       (SELECT count(DISTINCT user_id) FROM cu WHERE cu.idx <= l.idx) AS user_rows,
       (SELECT count(DISTINCT product_sk) FROM cp WHERE cp.idx <= l.idx) AS product_rows,
       (SELECT count(DISTINCT product_id) FROM cp WHERE cp.idx <= l.idx) AS current_products,
       (SELECT coalesce(datediff('day', strptime(CAST(min(date_sk) AS VARCHAR), '%Y%m%d'),
                                 strptime(CAST(max(date_sk) AS VARCHAR), '%Y%m%d')) + 1, 1)
        FROM facts f WHERE f.idx <= l.idx) AS calendar_days
FROM loadable l
