WITH counts (key_column, key_value, value, n) AS (
    SELECT 'store_id', store_id, store_location, count(*) FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'product_id', product_id, product_category, count(*) FROM sales GROUP BY ALL
)
SELECT
    key_column,
    key_value,
    count(*) AS n_values,
    sum(n)::BIGINT AS n_rows,
    first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_rows
FROM counts
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
