SELECT *, raw_rows - clean_rows AS removed_rows
FROM (SELECT (SELECT count(*) FROM landed) AS raw_rows, count(*) AS clean_rows FROM landed_sales)
