SELECT
    store_id,
    date,
    count(*) FILTER (side = 'export') AS export_only,
    count(*) FILTER (side = 'feed') AS feed_only,
    count(*) FILTER (side = 'both') AS in_both
FROM (
    SELECT *, 'export' AS side FROM (FROM sales EXCEPT FROM feed_sales)
    UNION ALL SELECT *, 'feed' FROM (FROM feed_sales EXCEPT FROM sales)
    UNION ALL SELECT *, 'both' FROM (FROM sales INTERSECT FROM feed_sales)
)
GROUP BY ALL
