WITH days AS (
    SELECT store_id, date, lead(date) OVER (PARTITION BY store_id ORDER BY date) AS next_date
    FROM sales
    WHERE date IS NOT NULL
)
SELECT
    store_id,
    date + 1 AS gap_start,
    next_date - 1 AS gap_end,
    (next_date - date - 1)::INTEGER AS n_days
FROM days
WHERE next_date - date > 1
