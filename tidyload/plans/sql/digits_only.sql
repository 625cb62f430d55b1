SELECT * REPLACE (
    regexp_replace(product_id, '[^0-9]', '', 'g') AS product_id
)
FROM raw_transactions
