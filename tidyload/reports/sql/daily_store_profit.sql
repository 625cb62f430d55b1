SELECT
    store_id,
    date,
    count(*) AS n_sales,
    sum(sp) AS revenue,
    sum(discount) AS discounts,
    sum(sp - cp) AS profit
FROM sales
GROUP BY ALL
