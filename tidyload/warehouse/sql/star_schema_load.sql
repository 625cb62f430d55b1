WITH facts AS (
    SELECT * FROM sales
    UNION
    SELECT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date
    FROM first_arrivals
),
stores AS (
    SELECT
        row_number() OVER (ORDER BY store_id NOT IN (SELECT store_id FROM sales), store_id)
            AS store_key,
        *
    FROM (
        SELECT DISTINCT ON (store_id) store_id, store_location
        FROM facts
        GROUP BY store_id, store_location
        ORDER BY store_location IS NULL, count(*) DESC, store_location
    )
),
products AS (
    SELECT
        row_number() OVER (ORDER BY product_id NOT IN (SELECT product_id FROM sales), product_id)
            AS product_key,
        *
    FROM (
        SELECT DISTINCT ON (product_id) product_id, product_category
        FROM facts
        GROUP BY product_id, product_category
        ORDER BY product_category IS NULL, count(*) DESC, product_category
    )
)
SELECT
    store_key, product_key, store_id, stores.store_location, products.product_category, product_id,
    mrp, cp, discount, sp, date
FROM facts
JOIN stores USING (store_id)
JOIN products USING (product_id)
