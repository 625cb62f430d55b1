SELECT store_id, date, count(*) AS n_sales, sum(sp) AS revenue FROM feed_sales GROUP BY ALL
