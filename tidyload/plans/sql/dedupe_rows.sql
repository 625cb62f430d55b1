SELECT DISTINCT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date
FROM repaired
WHERE origin = 'export'
