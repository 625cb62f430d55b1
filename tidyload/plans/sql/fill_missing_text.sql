WITH locations AS (
    SELECT DISTINCT ON (store_id) store_id, store_location AS usual_location
    FROM sales
    WHERE store_location IS NOT NULL
    GROUP BY store_id, store_location
    ORDER BY count(*) DESC, store_location
),
categories AS (
    SELECT DISTINCT ON (product_id) product_id, product_category AS usual_category
    FROM sales
    WHERE product_category IS NOT NULL
    GROUP BY product_id, product_category
    ORDER BY count(*) DESC, product_category
)
SELECT
    s.* REPLACE (
        coalesce(s.store_location, usual_location) AS store_location,
        coalesce(s.product_category, usual_category) AS product_category
    ),
    s.store_location IS NULL AND usual_location IS NOT NULL AS location_filled,
    s.product_category IS NULL AND usual_category IS NOT NULL AS category_filled
FROM sales AS s
LEFT JOIN locations USING (store_id)
LEFT JOIN categories USING (product_id)
