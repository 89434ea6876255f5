WITH counted AS (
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
next_batch AS (
    SELECT batch_id FROM pending
    WHERE batch_id = (SELECT min(batch_id) FROM pending) AND complete
)
SELECT batch_id, users_files, products_files, orders_files, total_bytes, first_arrival, last_arrival,
       users_files > 0 AND products_files > 0 AND orders_files > 0 AS complete
FROM per_label
