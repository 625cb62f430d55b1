SELECT *, raw_rows - clean_rows AS removed_rows
FROM (SELECT (SELECT count(*) FROM raw_transactions) AS raw_rows, count(*) AS clean_rows FROM sales)
