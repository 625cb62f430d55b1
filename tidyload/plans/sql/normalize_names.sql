SELECT * RENAME (sale_date AS date) FROM raw_transactions
