WITH contents AS (
    SELECT upload_id, list(line_text ORDER BY line_no) AS content FROM upload_lines GROUP BY ALL
)
SELECT
    upload_id,
    first_value(upload_id) OVER copies AS original_upload_id,
    object_key = first_value(object_key) OVER copies AS same_key,
    len(content) AS n_lines
FROM uploads
JOIN contents USING (upload_id)
WINDOW copies AS (PARTITION BY content ORDER BY uploaded_at, upload_id)
QUALIFY upload_id <> original_upload_id
