WITH medians AS (
    SELECT product_id, list(mrp ORDER BY mrp)[(count(*) + 1) // 2] AS median_mrp
    FROM sales
    WHERE mrp > 0
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT sales.*, median_mrp
FROM sales
JOIN medians USING (product_id)
WHERE mrp > 0 AND (mrp > 4 * median_mrp OR mrp < median_mrp / 4)
