SELECT
    s.* EXCLUDE (row_no),
    CASE WHEN NOT u.withdrawn THEN u.mrp END AS list_mrp,
    CASE
        WHEN s.date IS NULL THEN 'undated'
        WHEN u.update_id IS NULL THEN 'unlisted'
        WHEN u.withdrawn THEN 'withdrawn'
        WHEN s.mrp IS NULL OR u.mrp IS NULL THEN 'no_price'
        WHEN abs(s.mrp - u.mrp) > 0.005 THEN 'differs'
        ELSE 'ok'
    END AS status
FROM (SELECT *, row_number() OVER () AS row_no FROM sales) AS s
LEFT JOIN updates AS u ON u.product_id = s.product_id AND u.valid_from <= s.date
QUALIFY 1 = row_number() OVER (
    PARTITION BY row_no ORDER BY u.valid_from DESC, u.received_at DESC, u.update_id DESC
)
