SELECT DISTINCT ON (
    store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date
) *
FROM (SELECT *, NULL::DATE AS loaded_on FROM sales UNION ALL SELECT * FROM first_arrivals)
ORDER BY loaded_on NULLS FIRST
