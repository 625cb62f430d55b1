SELECT
    raw.store_location AS raw_location,
    store_location,
    count(*) AS n_rows,
    strlen(raw.store_location) > length(raw.store_location) AS lost_non_ascii
FROM repaired
WHERE origin = 'export' AND raw.store_location IS NOT NULL
GROUP BY ALL
