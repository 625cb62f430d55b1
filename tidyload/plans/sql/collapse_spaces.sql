SELECT * REPLACE (
    regexp_replace(store_location, '[[:space:]]+', ' ', 'g') AS store_location
)
FROM raw_transactions
