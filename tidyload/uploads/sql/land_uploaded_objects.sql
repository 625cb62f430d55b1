WITH winners AS (
    SELECT DISTINCT ON (object_key) object_key, upload_id
    FROM uploads
    ORDER BY uploaded_at DESC, upload_id DESC
),
files AS (
    SELECT upload_id, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM upload_lines
    GROUP BY upload_id
)
SELECT
    object_key,
    upload_id,
    strlen(coalesce(content, '')) AS n_bytes,
    sha256(coalesce(content, '')) AS sha256
FROM winners
LEFT JOIN files USING (upload_id)
