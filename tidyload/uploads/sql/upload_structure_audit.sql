SELECT
    upload_id,
    (SELECT count(*) FROM file_lines WHERE upload_id = u.upload_id AND is_blank) AS blank_lines,
    (SELECT count(*) FROM data_lines WHERE upload_id = u.upload_id) AS data_lines,
    (SELECT count(*) FROM data_lines WHERE upload_id = u.upload_id AND len(fields) < 9)
        AS short_lines,
    (SELECT count(*) FROM data_lines WHERE upload_id = u.upload_id AND len(fields) > 9)
        AS long_lines,
    upload_id IN (
        SELECT upload_id
        FROM headers
        WHERE regexp_full_match(array_to_string(fields, ''), '[[:ascii:]]*')
            AND list_transform(fields, lambda field: lower(trim(field, ' '))) = [
                'store_id', 'store_location', 'product_category', 'product_id',
                'mrp', 'cp', 'discount', 'sp', 'date'
            ]
    ) AS header_ok
FROM uploads AS u
