SELECT * FROM sales ORDER BY ALL ASC NULLS LAST LIMIT 10
