SELECT
    date,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) AS rows_after,
    bool_or(is_new) AS rewritten
FROM (
    SELECT date, false AS is_new FROM sales
    UNION ALL SELECT date, true FROM (FROM feed_sales EXCEPT FROM sales)
)
GROUP BY ALL
