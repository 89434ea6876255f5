-- uses: star
, counted AS (
    SELECT *, regexp_extract(path, '^raw/sales/(\d{4}-\d{2}-\d{2})/(users|products|orders)/([^/]+)$', 1) AS batch_id,
              regexp_extract(path, '^raw/sales/(\d{4}-\d{2}-\d{2})/(users|products|orders)/([^/]+)$', 2) AS feed,
              regexp_extract(path, '^raw/sales/(\d{4}-\d{2}-\d{2})/(users|products|orders)/([^/]+)$', 3) AS name
    FROM feed_files
),
files AS (
    SELECT * FROM counted
    WHERE batch_id <> '' AND TRY_CAST(batch_id AS DATE) IS NOT NULL
      AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
),
per_label AS (
    SELECT batch_id,
           count(*) FILTER (WHERE feed = 'users') AS users_files,
           count(*) FILTER (WHERE feed = 'products') AS products_files,
           count(*) FILTER (WHERE feed = 'orders') AS orders_files,
           CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
           min(modified_at) AS first_arrival, max(modified_at) AS last_arrival
    FROM files GROUP BY batch_id
),
mark AS (
    SELECT max(loaded_until) AS m FROM load_marks WHERE etl_name = 'sales' AND loaded_until IS NOT NULL
),
pending AS (
    SELECT p.*, users_files > 0 AND products_files > 0 AND orders_files > 0 AS complete
    FROM per_label p WHERE (SELECT m FROM mark) IS NULL OR batch_id > (SELECT m FROM mark)
),
numbered AS (
    SELECT p.batch_id, complete, complete AND p.batch_id IN (SELECT batch_id FROM loadable) AS loads,
           CAST(row_number() OVER (ORDER BY p.batch_id) AS INTEGER) AS run
    FROM pending p
),
last_run AS (
    SELECT coalesce(min(run) FILTER (WHERE NOT loads), CAST(count(*) AS INTEGER) + 1) AS run FROM numbered
),
loaded AS (
    SELECT n.run, n.batch_id, (SELECT count(*) FROM facts f WHERE f.batch_id = n.batch_id) AS fact_rows,
           (SELECT count(*) FROM classified c WHERE c.batch_id = n.batch_id AND reason IS NOT NULL) AS dropped_orders
    FROM numbered n, last_run l WHERE n.run < l.run
)
SELECT run, batch_id, 'loaded' AS outcome, fact_rows, dropped_orders, batch_id AS loaded_until FROM loaded
UNION ALL
SELECT l.run, CASE WHEN n.complete THEN n.batch_id END, CASE WHEN n.complete THEN 'rejected' ELSE 'no_data' END, 0, 0,
       coalesce((SELECT max(batch_id) FROM loaded), (SELECT m FROM mark))
FROM last_run l LEFT JOIN numbered n ON n.run = l.run
