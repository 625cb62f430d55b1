SELECT *, 'sp_mismatch' AS rule_name FROM sales WHERE abs(mrp - discount - sp) > 0.005
UNION ALL
SELECT *, 'mixed_signs'
FROM sales
WHERE (mrp > 0 OR cp > 0 OR discount > 0 OR sp > 0)
    AND (mrp < 0 OR cp < 0 OR discount < 0 OR sp < 0)
UNION ALL
SELECT *, 'discount_above_mrp' FROM sales WHERE mrp > 0 AND discount > mrp
UNION ALL
SELECT *, 'below_cost' FROM sales WHERE sp > 0 AND cp > sp
