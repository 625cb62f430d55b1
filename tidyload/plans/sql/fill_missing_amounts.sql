SELECT
    * REPLACE (
        coalesce(s.mrp, s.sp + s.discount) AS mrp,
        coalesce(s.discount, s.mrp - s.sp) AS discount,
        coalesce(s.sp, s.mrp - s.discount) AS sp
    ),
    CASE
        WHEN list_count([s.mrp, s.discount, s.sp]) <> 2 THEN NULL
        WHEN s.mrp IS NULL THEN 'mrp'
        WHEN s.discount IS NULL THEN 'discount'
        ELSE 'sp'
    END AS filled
FROM sales AS s
