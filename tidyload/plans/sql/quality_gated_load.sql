WITH days AS (
    SELECT
        arrived_at::DATE AS arrival_day,
        count(*) AS raw_rows,
        count(*) FILTER (store_id IS NULL OR product_id IS NULL) AS keyless_rows,
        count(*) FILTER (date IS NULL) AS undated_rows,
        count(DISTINCT (
            store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date
        )) FILTER (store_id IS NOT NULL AND product_id IS NOT NULL) AS clean_rows
    FROM repaired
    WHERE origin = 'feed'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (clean_rows),
    keyless_rows * 20 <= raw_rows AND undated_rows * 20 <= raw_rows AS passed,
    if(passed, clean_rows, 0) AS published_rows
FROM days
