SELECT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date
FROM keyed
WHERE origin = 'export'
