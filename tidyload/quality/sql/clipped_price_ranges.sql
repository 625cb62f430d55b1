WITH RECURSIVE passes (product_id, n_values, kept, n_passes) AS (
    SELECT product_id, count(*), list(mrp), 0 FROM sales WHERE mrp > 0 GROUP BY product_id
    UNION ALL
    SELECT
        product_id,
        n_values,
        list_filter(kept, lambda price: abs(price - mean) <= 3 * deviation + 0.005) AS survivors,
        n_passes + 1
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    WHERE len(survivors) < len(kept)
)
SELECT
    product_id,
    n_values,
    len(kept) AS n_kept,
    list_min(kept) AS low_mrp,
    list_max(kept) AS high_mrp,
    list_avg(kept) AS mean_mrp,
    n_passes AS n_rounds
FROM passes
QUALIFY n_passes = max(n_passes) OVER (PARTITION BY product_id)
