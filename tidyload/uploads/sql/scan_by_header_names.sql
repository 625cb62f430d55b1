WITH layouts AS (
    SELECT
        upload_id,
        list_transform(
            fields, lambda field: lower(trim(regexp_replace(field, '[^A-Za-z0-9]+', '_', 'g'), '_'))
        ) AS names
    FROM headers
)
SELECT
    upload_id,
    nullif(fields[list_position(names, 'store_id')], '') AS store_id,
    nullif(fields[list_position(names, 'store_location')], '') AS store_location,
    nullif(fields[list_position(names, 'product_category')], '') AS product_category,
    nullif(fields[list_position(names, 'product_id')], '') AS product_id,
    nullif(fields[list_position(names, 'mrp')], '') AS mrp,
    nullif(fields[list_position(names, 'cp')], '') AS cp,
    nullif(fields[list_position(names, 'discount')], '') AS discount,
    nullif(fields[list_position(names, 'sp')], '') AS sp,
    nullif(fields[list_position(names, 'date')], '') AS sale_date
FROM data_lines
JOIN layouts USING (upload_id)
WHERE list_has_all(names, ['store_id', 'product_id'])
