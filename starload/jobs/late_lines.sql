-- uses: star
-- Order lines whose file came after the mark had reached their batch.
, commits AS (
    SELECT committed_at, max(loaded_until) AS mark FROM (
        SELECT committed_at, max(loaded_until) OVER (ORDER BY committed_at) AS loaded_until FROM load_marks WHERE etl_name = 'sales'
    ) GROUP BY committed_at
),
arrived AS (
    SELECT o.id, o.created_at, o.user_id, o.product_id, o.discount, o.quantity, o.batch_id, o.file_path, f.modified_at AS arrived_at
    FROM order_feed o JOIN feed_files f ON f.path = o.file_path
    UNION ALL
    SELECT id, created_at, user_id, product_id, discount, quantity, batch_id, file_path, arrived_at FROM late_order_feed
),
late AS (
    SELECT a.*, c.mark, (SELECT max(idx) FROM loadable l WHERE l.batch_id <= c.mark) AS at_idx,
           (CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(created_at AS TIMESTAMP) END) AS ordered_at
    FROM arrived a ASOF JOIN commits c ON a.arrived_at >= c.committed_at
    WHERE a.batch_id <= c.mark AND a.batch_id IN (SELECT batch_id FROM loadable)
)
