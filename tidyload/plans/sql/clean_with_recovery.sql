WITH pointed AS (
    SELECT
        store_id,
        store_location,
        product_category,
        product_id,
        list_transform(
            list_transform([raw.mrp, raw.cp, raw.discount, raw.sp], lambda text: trim(text, ' ')),
            lambda text: if(
                regexp_matches(text, ',\d\d[^0-9.,]*$'),
                regexp_replace(replace(text, '.', ''), ',([^,]*)$', '.\1'),
                text
            )
        ) AS texts,
        trim(raw.sale_date, ' ') AS day
    FROM keyed
    WHERE origin = 'export'
),
recovered AS (
    SELECT
        *,
        list_transform(texts, lambda text: CASE
            WHEN text LIKE '(%)'
                THEN -abs(try_cast(regexp_replace(text, '[^0-9.-]', '', 'g') AS DOUBLE))
            WHEN text LIKE '%-'
                THEN -abs(try_cast(regexp_replace(text[:-2], '[^0-9.-]', '', 'g') AS DOUBLE))
            ELSE try_cast(regexp_replace(text, '[^0-9.-]', '', 'g') AS DOUBLE)
        END) AS amounts,
        CASE
            WHEN regexp_matches(day, '^\d{4}-\d\d?-\d\d?($|[ T])')
                THEN try_strptime(regexp_extract(day, '^[0-9-]+'), '%Y-%m-%d')
            WHEN regexp_full_match(day, '\d\d/\d\d/\d{4}') THEN try_strptime(day, '%d/%m/%Y')
            WHEN regexp_full_match(day, '\d{8}') THEN try_strptime(day, '%Y%m%d')
        END::DATE AS any_date
    FROM pointed
)
SELECT DISTINCT
    store_id,
    store_location,
    product_category,
    product_id,
    amounts[1] + 0 AS mrp,
    amounts[2] + 0 AS cp,
    amounts[3] + 0 AS discount,
    amounts[4] + 0 AS sp,
    CASE WHEN year(any_date) > 0 THEN any_date END AS date
FROM recovered
