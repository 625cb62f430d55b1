WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM sales)
SELECT * EXCLUDE (row_no)
FROM numbered AS own
ANTI JOIN numbered AS other
    ON own.store_id = other.store_id
    AND own.product_id = other.product_id
    AND own.row_no <> other.row_no
    AND (own.store_location IS NULL OR own.store_location = other.store_location)
    AND (own.product_category IS NULL OR own.product_category = other.product_category)
    AND (own.mrp IS NULL OR own.mrp = other.mrp)
    AND (own.cp IS NULL OR own.cp = other.cp)
    AND (own.discount IS NULL OR own.discount = other.discount)
    AND (own.sp IS NULL OR own.sp = other.sp)
    AND (own.date IS NULL OR own.date = other.date)
