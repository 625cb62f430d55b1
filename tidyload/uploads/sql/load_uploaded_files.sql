SELECT DISTINCT * EXCLUDE (upload_id)
FROM upload_sales
WHERE upload_id IN (
    SELECT upload_id
    FROM uploads
    QUALIFY 1 = row_number() OVER (
        PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC
    )
)
