SELECT
    product_id,
    count(*) AS n_rows,
    count(DISTINCT raw.product_id) AS n_spellings,
    count(*) FILTER (NOT contains(raw.product_id, product_id)) AS n_glued,
    length(product_id) = 8 AS well_formed
FROM repaired
WHERE origin = 'export' AND product_id IS NOT NULL
GROUP BY product_id
