WITH cells (column_name, text, number) AS (
    SELECT 'store_id', store_id, NULL::DOUBLE FROM sales
    UNION ALL SELECT 'store_location', store_location, NULL::DOUBLE FROM sales
    UNION ALL SELECT 'product_category', product_category, NULL::DOUBLE FROM sales
    UNION ALL SELECT 'product_id', product_id, NULL::DOUBLE FROM sales
    UNION ALL SELECT 'mrp', NULL, mrp FROM sales
    UNION ALL SELECT 'cp', NULL, cp FROM sales
    UNION ALL SELECT 'discount', NULL, discount FROM sales
    UNION ALL SELECT 'sp', NULL, sp FROM sales
    UNION ALL SELECT 'date', date::VARCHAR, NULL FROM sales
)
SELECT
    column_name,
    count(cells.column_name) AS n_rows,
    count(cells.column_name) - count(text) - count(number) AS n_null,
    count(DISTINCT text) + count(DISTINCT number) AS n_distinct,
    min(text) AS min_text,
    max(text) AS max_text,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value
FROM sales_columns
LEFT JOIN cells USING (column_name)
GROUP BY ALL
