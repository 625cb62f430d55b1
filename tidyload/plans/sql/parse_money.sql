SELECT * REPLACE (
    try_cast(regexp_replace(mrp, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS mrp,
    try_cast(regexp_replace(cp, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS cp,
    try_cast(regexp_replace(discount, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS discount,
    try_cast(regexp_replace(sp, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS sp
)
FROM raw_transactions
