SELECT * REPLACE (
    nullif(store_id, '') AS store_id,
    nullif(store_location, '') AS store_location,
    nullif(product_category, '') AS product_category,
    nullif(product_id, '') AS product_id
)
FROM raw_transactions
