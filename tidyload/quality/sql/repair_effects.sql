WITH export AS (SELECT * FROM repaired WHERE origin = 'export'),
cells (column_name, before, after, kept) AS (
    SELECT 'store_id', raw.store_id, store_id, store_id
    FROM export
    UNION ALL
    SELECT 'store_location', raw.store_location, store_location, store_location
    FROM export
    UNION ALL
    SELECT 'product_category', raw.product_category, product_category, product_category
    FROM export
    UNION ALL
    SELECT 'product_id', raw.product_id, product_id, product_id
    FROM export
    UNION ALL
    SELECT 'mrp', raw.mrp, mrp::VARCHAR, regexp_replace(raw.mrp, '[^0-9.-]', '', 'g')
    FROM export
    UNION ALL
    SELECT 'cp', raw.cp, cp::VARCHAR, regexp_replace(raw.cp, '[^0-9.-]', '', 'g')
    FROM export
    UNION ALL
    SELECT
        'discount',
        raw.discount,
        discount::VARCHAR,
        regexp_replace(raw.discount, '[^0-9.-]', '', 'g')
    FROM export
    UNION ALL
    SELECT 'sp', raw.sp, sp::VARCHAR, regexp_replace(raw.sp, '[^0-9.-]', '', 'g')
    FROM export
    UNION ALL
    SELECT 'date', raw.sale_date, date::VARCHAR, date::VARCHAR
    FROM export
)
SELECT
    column_name,
    count(cells.column_name) FILTER (before IS NULL) AS n_null,
    count(before) FILTER (after IS NULL) AS n_lost,
    count(after) FILTER (length(kept) < length(before)) AS n_altered,
    count(after) FILTER (length(kept) = length(before)) AS n_intact,
    count(DISTINCT before) AS distinct_raw,
    count(DISTINCT after) AS distinct_repaired
FROM sales_columns
LEFT JOIN cells USING (column_name)
GROUP BY ALL
