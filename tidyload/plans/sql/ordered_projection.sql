SELECT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, sale_date
FROM daily_transactions
