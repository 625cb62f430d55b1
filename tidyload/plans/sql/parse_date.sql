SELECT * REPLACE (
    CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') AND sale_date NOT LIKE '0000%'
        THEN try_cast(sale_date AS DATE) END AS sale_date
)
FROM raw_transactions
