SELECT product_id, product_category, mrp, cp, valid_from, update_id
FROM updates
QUALIFY NOT withdrawn AND 1 = row_number() OVER (
    PARTITION BY product_id ORDER BY valid_from DESC, received_at DESC, update_id DESC
)
