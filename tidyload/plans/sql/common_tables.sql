-- The repaired and clean forms of the input tables, on which every job's statement builds.
WITH
file_lines AS (
    SELECT
        upload_id,
        line_no,
        regexp_replace(line_text, '[\r\n]', ' ', 'g') AS line,
        regexp_full_match(line_text, '[ \t\r\n]*') AS is_blank
    FROM upload_lines
),
split_lines AS (
    SELECT
        upload_id,
        line_no,
        keeps_mark,
        row_number() OVER (PARTITION BY upload_id, keeps_mark ORDER BY line_no) = 1 AS is_header,
        list_transform(
            regexp_extract_all(
                ',' || if(keeps_mark, line, regexp_replace(line, '^\x{FEFF}', '')),
                ',("(?:[^"]|"")*"?[^,]*|[^,]*)',
                1
            ),
            lambda field: if(
                starts_with(field, '"'),
                replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'),
                field
            )
        ) AS fields
    FROM (SELECT *, unnest([true, false]) AS keeps_mark FROM file_lines WHERE NOT is_blank)
),
data_lines AS (SELECT upload_id, fields FROM split_lines WHERE keeps_mark AND NOT is_header),
headers AS (SELECT upload_id, fields FROM split_lines WHERE is_header AND NOT keeps_mark),
upload_rows AS (
    SELECT
        upload_id,
        nullif(fields[1], '') AS store_id,
        nullif(fields[2], '') AS store_location,
        nullif(fields[3], '') AS product_category,
        nullif(fields[4], '') AS product_id,
        nullif(fields[5], '') AS mrp,
        nullif(fields[6], '') AS cp,
        nullif(fields[7], '') AS discount,
        nullif(fields[8], '') AS sp,
        nullif(fields[9], '') AS sale_date
    FROM data_lines
),
landed AS (SELECT nullif(regexp_replace(COLUMNS(*), '[\r\n]', ' ', 'g'), '') FROM raw_transactions),
repaired AS NOT MATERIALIZED (
    SELECT
        origin,
        arrival_id,
        arrived_at,
        upload_id,
        struct_pack(
            store_id, store_location, product_category, product_id,
            mrp, cp, discount, sp, sale_date
        ) AS raw,
        nullif(trim(store_id, ' '), '') AS store_id,
        nullif(
            regexp_replace(
                trim(regexp_replace(store_location, '[^A-Za-z0-9 ]', '', 'g'), ' '), ' +', ' ', 'g'
            ),
            ''
        ) AS store_location,
        nullif(trim(product_category, ' '), '') AS product_category,
        nullif(regexp_replace(product_id, '[^0-9]', '', 'g'), '') AS product_id,
        try_cast(regexp_replace(mrp, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS mrp,
        try_cast(regexp_replace(cp, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS cp,
        try_cast(regexp_replace(discount, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS discount,
        try_cast(regexp_replace(sp, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS sp,
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') AND sale_date NOT LIKE '0000%'
            THEN try_cast(sale_date AS DATE) END AS date
    FROM (
        SELECT 'export' AS origin, * FROM raw_transactions
        UNION ALL BY NAME SELECT 'landed' AS origin, * FROM landed
        UNION ALL BY NAME SELECT 'feed' AS origin, * FROM daily_transactions
        UNION ALL BY NAME SELECT 'upload' AS origin, * FROM upload_rows
    )
),
keyed AS NOT MATERIALIZED (
    SELECT * FROM repaired WHERE store_id IS NOT NULL AND product_id IS NOT NULL
),
sales AS (
    SELECT DISTINCT * EXCLUDE (origin, arrival_id, arrived_at, upload_id, raw)
    FROM keyed
    WHERE origin = 'export'
),
landed_sales AS (
    SELECT DISTINCT * EXCLUDE (origin, arrival_id, arrived_at, upload_id, raw)
    FROM keyed
    WHERE origin = 'landed'
),
sales_columns AS (
    SELECT unnest([
        'store_id', 'store_location', 'product_category', 'product_id',
        'mrp', 'cp', 'discount', 'sp', 'date'
    ]) AS column_name
),
first_arrivals AS (
    SELECT
        * EXCLUDE (origin, arrival_id, arrived_at, upload_id, raw),
        min(arrived_at)::DATE AS arrived_on
    FROM keyed
    WHERE origin = 'feed'
    GROUP BY ALL
),
feed_sales AS (SELECT * EXCLUDE (arrived_on) FROM first_arrivals),
upload_sales AS (
    SELECT DISTINCT * EXCLUDE (origin, arrival_id, arrived_at, raw)
    FROM keyed
    WHERE origin = 'upload'
),
stores AS (
    SELECT DISTINCT
        trim(store_id, ' ') AS store_id,
        nullif(
            regexp_replace(
                trim(regexp_replace(store_location, '[^\p{L}0-9 ]', '', 'g'), ' '), ' +', ' ', 'g'
            ),
            ''
        ) AS store_location,
        CASE WHEN regexp_full_match(opened_on, '\d\d/\d\d/\d{4}') AND opened_on NOT LIKE '%0000'
            THEN try_strptime(opened_on, '%d/%m/%Y')::DATE END AS opened_on,
        CASE WHEN regexp_full_match(closed_on, '\d\d/\d\d/\d{4}') AND closed_on NOT LIKE '%0000'
            THEN try_strptime(closed_on, '%d/%m/%Y')::DATE END AS closed_on
    FROM store_directory
    WHERE trim(store_id, ' ') <> ''
),
updates AS (
    SELECT DISTINCT *
    FROM (
        SELECT
            update_id,
            received_at,
            nullif(regexp_replace(product_id, '[^0-9]', '', 'g'), '') AS product_id,
            nullif(trim(product_category, ' '), '') AS product_category,
            try_cast(regexp_replace(mrp, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS mrp,
            try_cast(regexp_replace(cp, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS cp,
            CASE WHEN regexp_full_match(valid_from, '\d{4}-\d\d-\d\d') AND valid_from >= '0001'
                THEN try_cast(valid_from AS DATE) END AS valid_from,
            coalesce(withdrawn, false) AS withdrawn
        FROM price_updates
    )
    WHERE product_id IS NOT NULL AND valid_from IS NOT NULL
)
