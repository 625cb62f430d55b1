SELECT * REPLACE (
    trim(regexp_replace(store_location, '[^A-Za-z0-9 ]', '', 'g'), ' ') AS store_location
)
FROM raw_transactions
