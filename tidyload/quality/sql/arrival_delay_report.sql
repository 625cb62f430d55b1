SELECT
    store_id,
    count(*) AS n_rows,
    count(*) FILTER (delay > 2) AS late_rows,
    count(*) FILTER (delay < 0) AS future_rows,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay
FROM (SELECT store_id, (arrived_on - date)::INTEGER AS delay FROM first_arrivals)
WHERE delay IS NOT NULL
GROUP BY store_id
