WITH counts AS (
    SELECT
        column_name,
        value,
        count(*) FILTER (side = 'base') AS n_base,
        count(*) FILTER (side = 'feed') AS n_feed
    FROM (SELECT *, 'base' AS side FROM sales UNION ALL SELECT *, 'feed' FROM feed_sales)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (store_id, store_location, product_category, product_id)
    )
    GROUP BY ALL
)
SELECT
    column_name,
    count(*) FILTER (n_base = 0) AS new_values,
    count(*) FILTER (n_feed = 0) AS gone_values,
    sum(abs(
        n_base / (SELECT nullif(count(*), 0) FROM sales)
        - n_feed / (SELECT nullif(count(*), 0) FROM feed_sales)
    )) / 2 AS distance
FROM (
    SELECT unnest(['store_id', 'store_location', 'product_category', 'product_id']) AS column_name
)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
