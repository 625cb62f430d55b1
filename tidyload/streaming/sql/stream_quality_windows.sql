SELECT
    date_trunc('hour', arrived_at) AS window_start,
    count(*) AS raw_rows,
    count(*) FILTER (store_id IS NULL OR product_id IS NULL) AS keyless_rows,
    count(*) FILTER (date IS NULL) AS undated_rows,
    count(*) FILTER (list_count([mrp, cp, discount, sp]) < 4) AS unpriced_rows
FROM repaired
WHERE origin = 'feed'
GROUP BY ALL
