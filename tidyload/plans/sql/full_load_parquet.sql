SELECT * FROM landed_sales
