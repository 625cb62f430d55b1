SELECT
    column_name,
    regexp_replace(regexp_replace(value, '[A-Za-z]+', 'A', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS n_rows,
    min(value) AS example
FROM raw_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
