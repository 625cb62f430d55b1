WITH counts AS (
    SELECT
        store_id,
        count(*) AS raw_rows,
        count(*) FILTER (all_present) AS keyed_rows,
        count(DISTINCT raw) FILTER (all_present) AS spellings,
        count(DISTINCT (store_location, product_category, product_id, mrp, cp, discount, sp, date))
            FILTER (all_present) AS clean_rows
    FROM (SELECT *, store_id IS NOT NULL AND product_id IS NOT NULL AS all_present FROM repaired)
    WHERE origin = 'export'
    GROUP BY ALL
)
SELECT
    store_id,
    raw_rows,
    raw_rows - keyed_rows AS keyless_rows,
    keyed_rows - spellings AS exact_duplicates,
    spellings - clean_rows AS repaired_duplicates,
    clean_rows
FROM counts
