SELECT * FROM feed_sales
