SELECT
    store_id,
    row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, product_id)::INTEGER
        AS sales_rank,
    product_id,
    count(*) AS n_sales
FROM sales
WHERE sp IS NULL OR sp >= 0
GROUP BY store_id, product_id
QUALIFY sales_rank <= 10
