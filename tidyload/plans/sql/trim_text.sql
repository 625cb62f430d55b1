SELECT * REPLACE (
    trim(store_id, ' ') AS store_id,
    trim(store_location, ' ') AS store_location,
    trim(product_category, ' ') AS product_category,
    trim(product_id, ' ') AS product_id
)
FROM raw_transactions
