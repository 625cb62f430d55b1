WITH judged AS (
    SELECT
        *,
        first_value(arrival_id) OVER (
            PARTITION BY
                store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date
            ORDER BY arrived_at, arrival_id
        ) AS first_id
    FROM repaired
    WHERE origin = 'feed'
)
SELECT
    arrival_id,
    raw.*,
    CASE
        WHEN store_id IS NULL THEN 'no_store_id'
        WHEN product_id IS NULL THEN 'no_product_id'
        ELSE 'duplicate'
    END AS reason,
    CASE WHEN reason = 'duplicate' THEN first_id END AS kept_arrival_id
FROM judged
WHERE store_id IS NULL OR product_id IS NULL OR arrival_id <> first_id
