WITH lbl AS (SELECT DISTINCT batch_id FROM order_feed),
nxt AS (SELECT batch_id, lead(batch_id) OVER (ORDER BY batch_id) AS next_label FROM lbl),
rows AS (
    SELECT o.batch_id, CAST((CASE WHEN regexp_matches(o.created_at, '(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(o.created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(o.created_at AS TIMESTAMP) END) AS DATE) AS day, n.next_label
    FROM order_feed o JOIN nxt n USING (batch_id)
)
SELECT batch_id,
       count(*) FILTER (WHERE day IS NOT NULL AND day >= CAST(batch_id AS DATE) AND (next_label IS NULL OR day < CAST(next_label AS DATE))) AS on_time,
       count(*) FILTER (WHERE day < CAST(batch_id AS DATE)) AS before_label,
       min(day) FILTER (WHERE day < CAST(batch_id AS DATE)) AS earliest_date,
       count(*) FILTER (WHERE day >= CAST(batch_id AS DATE) AND next_label IS NOT NULL AND day >= CAST(next_label AS DATE)) AS after_next,
       count(*) FILTER (WHERE day IS NULL) AS unparsed
FROM rows GROUP BY batch_id
