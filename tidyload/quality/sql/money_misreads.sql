SELECT
    column_name,
    raw_text,
    try_cast(regexp_replace(raw_text, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS amount,
    count(*) AS n_rows
FROM raw_transactions UNPIVOT (raw_text FOR column_name IN (mrp, cp, discount, sp))
WHERE NOT regexp_full_match(trim(raw_text, ' '), '-?\$?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?')
GROUP BY ALL
