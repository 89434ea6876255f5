-- uses: star
, raw AS (SELECT o.*, l.idx, {'a': o.created_at, 'b': o.user_id, 'c': o.product_id, 'd': o.discount, 'e': o.quantity} AS form
          FROM order_feed o JOIN loadable l USING (batch_id)),
last_batch AS (SELECT id, max(idx) AS idx, count(*) AS lines FROM raw GROUP BY id),
forms AS (SELECT DISTINCT r.id, r.form, b.lines FROM raw r JOIN last_batch b USING (id, idx)),
valid AS (SELECT * FROM forms WHERE id IN (SELECT id FROM forms GROUP BY id HAVING count(*) = 1)),
candidates AS (SELECT DISTINCT r.id, r.idx, r.form, v.lines FROM raw r JOIN valid v ON v.id = r.id AND v.form IS NOT DISTINCT FROM r.form),
resolved AS (
    SELECT c.*, pa.product_sk FROM candidates c
    JOIN user_first u ON u.user_id = c.form.b AND u.first_idx <= c.idx
    ASOF JOIN prod_app pa ON pa.product_id = c.form.c AND c.idx >= pa.idx
),
first AS (
    SELECT *, form.a AS created_at, form.d AS discount, form.e AS quantity,
           (CASE WHEN regexp_matches(form.a, '(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(form.a AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(form.a AS TIMESTAMP) END) AS ordered_at
    FROM resolved QUALIFY row_number() OVER (PARTITION BY id ORDER BY idx) = 1
)
SELECT md5(CAST(f.id AS VARCHAR)) AS order_sk, CAST(strftime(f.ordered_at, '%Y%m%d') AS INTEGER) AS date_sk,
       md5(CAST(f.form.b AS VARCHAR)) AS user_sk, f.product_sk, f.id AS order_id,
       CASE WHEN regexp_full_match(f.discount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(f.discount AS DECIMAL(4,2)) END AS discount,
       CASE WHEN regexp_full_match(f.quantity, '\s*[+-]?\d+\s*') THEN TRY_CAST(f.quantity AS INTEGER) END AS quantity,
       l.batch_id, f.lines
FROM first f JOIN loadable l USING (idx)
