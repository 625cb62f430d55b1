SELECT
    arrival_id,
    store_id,
    product_id,
    date,
    CASE
        WHEN store_id IS NULL OR product_id IS NULL THEN 'keyless'
        WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
        WHEN date IS NULL OR date > arrived_at::DATE THEN 'bad_date'
        WHEN date < arrived_at::DATE - 2 THEN 'late'
        ELSE 'accepted'
    END AS route
FROM repaired
WHERE origin = 'feed'
