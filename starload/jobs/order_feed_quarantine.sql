SELECT id AS order_id, batch_id, file_path, list_filter([
    CASE WHEN created_at IS NOT NULL AND trim(created_at) <> '' AND (CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(created_at AS TIMESTAMP) END) IS NULL THEN 'created_at' END,
    CASE WHEN discount IS NOT NULL AND trim(discount) <> '' AND (CASE WHEN regexp_full_match(discount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(discount AS DECIMAL(4,2)) END) IS NULL THEN 'discount' END,
    CASE WHEN quantity IS NOT NULL AND trim(quantity) <> '' AND (CASE WHEN regexp_full_match(quantity, '\s*[+-]?\d+\s*') THEN TRY_CAST(quantity AS INTEGER) END) IS NULL THEN 'quantity' END
], lambda x: x IS NOT NULL) AS problems
FROM order_feed
WHERE len(problems) > 0
