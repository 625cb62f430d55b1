SELECT
    CASE grouping(store_location, product_category)
        WHEN 0 THEN 'category' WHEN 1 THEN 'location' ELSE 'total'
    END AS grain,
    store_location,
    product_category,
    count(*) AS n_sales,
    count(DISTINCT store_id) AS n_stores,
    sum(sp) AS revenue
FROM sales
GROUP BY ROLLUP (store_location, product_category)
HAVING count(*) > 0
