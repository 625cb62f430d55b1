SELECT
    product_id,
    count(*) AS n_sales,
    sum(sp) AS revenue,
    min(date) AS first_date,
    max(date) AS last_date
FROM (FROM sales UNION FROM feed_sales)
GROUP BY ALL
