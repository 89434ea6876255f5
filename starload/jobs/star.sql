-- Shared definitions: which batches load, conformed feeds, and the star after every
-- loadable batch. Fact lookups use an ASOF join: the product version current after an
-- order's batch is the product's row in the latest loadable snapshot at or before it.
WITH
labels AS (
    SELECT batch_id FROM order_feed
    UNION SELECT batch_id FROM user_snapshots
    UNION SELECT batch_id FROM product_snapshots
),
snap_ok AS (
    SELECT 'users' AS feed, batch_id,
           count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) = count(DISTINCT id) AS ok
    FROM user_snapshots GROUP BY batch_id
    UNION ALL
    SELECT 'products', batch_id,
           count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) = count(DISTINCT id)
    FROM product_snapshots GROUP BY batch_id
),
plan AS (
    SELECT l.batch_id,
           coalesce(u.ok, false) AND coalesce(p.ok, false) AND o.batch_id IS NOT NULL AS ready
    FROM labels l
    LEFT JOIN snap_ok u ON u.feed = 'users' AND u.batch_id = l.batch_id
    LEFT JOIN snap_ok p ON p.feed = 'products' AND p.batch_id = l.batch_id
    LEFT JOIN (SELECT DISTINCT batch_id FROM order_feed) o ON o.batch_id = l.batch_id
),
loadable AS (
    SELECT batch_id, CAST(row_number() OVER (ORDER BY batch_id) AS INTEGER) AS idx
    FROM plan
    WHERE batch_id < coalesce((SELECT min(batch_id) FROM plan WHERE NOT ready), chr(127))
),
cu_all AS (
    SELECT md5(CAST(id AS VARCHAR)) AS user_sk, id AS user_id, name, email, address, city, state, zip,
           CASE WHEN regexp_full_match(birth_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(birth_date AS DATE) END AS birth_date,
           (CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(created_at AS TIMESTAMP) END) AS created_at,
           batch_id
    FROM user_snapshots
),
cp_all AS (
    SELECT md5(concat_ws(':', coalesce(replace(replace(CAST(id AS VARCHAR), '\', '\\'), ':', '\:'), '\N'),
                              coalesce(replace(replace(CAST(CASE WHEN regexp_full_match(price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(price AS DOUBLE) END AS VARCHAR), '\', '\\'), ':', '\:'), '\N'),
                              coalesce(replace(replace(title, '\', '\\'), ':', '\:'), '\N'), coalesce(replace(replace(category, '\', '\\'), ':', '\:'), '\N'), coalesce(replace(replace(vendor, '\', '\\'), ':', '\:'), '\N'))) AS product_sk,
           id AS product_id,
           CASE WHEN regexp_full_match(price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(price AS DECIMAL(10,0)) END AS price,
           title, category, vendor,
           (CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(created_at AS TIMESTAMP) END) AS created_at,
           1 AS is_current,
           batch_id,
           CASE WHEN regexp_full_match(price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(price AS DOUBLE) END AS price_value
    FROM product_snapshots
),
co_all AS (
    SELECT md5(CAST(id AS VARCHAR)) AS order_sk, id AS order_id, user_id, product_id,
           CAST(strftime((CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(created_at AS TIMESTAMP) END), '%Y%m%d') AS INTEGER) AS date_sk,
           CASE WHEN regexp_full_match(discount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(discount AS DECIMAL(4,2)) END AS discount,
           CASE WHEN regexp_full_match(quantity, '\s*[+-]?\d+\s*') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
           batch_id, file_path
    FROM order_feed
),
cu AS (SELECT c.*, l.idx FROM cu_all c JOIN loadable l USING (batch_id)),
cp AS (SELECT c.*, l.idx FROM cp_all c JOIN loadable l USING (batch_id)),
co AS (SELECT c.*, l.idx FROM co_all c JOIN loadable l USING (batch_id)),
user_first AS (SELECT user_id, min(idx) AS first_idx FROM cu GROUP BY user_id),
prod_app AS (SELECT product_id, idx, product_sk FROM cp),
classified AS (
    SELECT co.*, md5(CAST(co.user_id AS VARCHAR)) AS user_sk, pa.product_sk,
           CASE WHEN co.user_id IS NULL THEN 'null_user'
                WHEN uf.user_id IS NULL THEN 'unknown_user'
                WHEN co.product_id IS NULL THEN 'null_product'
                WHEN pa.product_sk IS NULL THEN 'unknown_product' END AS reason
    FROM co
    LEFT JOIN user_first uf ON uf.user_id = co.user_id AND uf.first_idx <= co.idx
    ASOF LEFT JOIN prod_app pa ON pa.product_id = co.product_id AND co.idx >= pa.idx
),
facts AS (
    SELECT order_sk, date_sk, user_sk, product_sk, order_id, discount, quantity, batch_id, idx
    FROM classified WHERE reason IS NULL
),
dim_users AS (
    SELECT user_sk, user_id, name, email, address, city, state, zip, birth_date, created_at
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY idx DESC) AS rn FROM cu) WHERE rn = 1
),
latest_sk AS (
    SELECT product_id, product_sk AS current_sk
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY idx DESC) AS rn FROM cp) WHERE rn = 1
),
dim_products AS (
    SELECT v.product_sk, v.product_id, v.price, v.title, v.category, v.vendor, v.created_at,
           CAST(CASE WHEN v.product_sk = l.current_sk THEN 1 ELSE 0 END AS INTEGER) AS is_current
    FROM (SELECT *, row_number() OVER (PARTITION BY product_sk ORDER BY idx) AS rn FROM cp) v
    JOIN latest_sk l USING (product_id)
    WHERE v.rn = 1
),
cal_bounds AS (
    SELECT strptime(CAST(coalesce(min(date_sk), 99990101) AS VARCHAR), '%Y%m%d') AS lo,
           strptime(CAST(coalesce(max(date_sk), 99990101) AS VARCHAR), '%Y%m%d') AS hi
    FROM facts
),
calendar AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS date_,
           CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
           CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name_of_week,
           CAST(day(d) AS INTEGER) AS day
    FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM cal_bounds)
),
priced AS (
    SELECT f.*, p.product_id, p.price, p.category
    FROM facts f LEFT JOIN dim_products p USING (product_sk)
)
