SELECT
    store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date,
    count(*) AS n_copies,
    count(DISTINCT raw) AS n_spellings
FROM keyed
WHERE origin = 'export'
GROUP BY ALL
HAVING count(*) > 1
