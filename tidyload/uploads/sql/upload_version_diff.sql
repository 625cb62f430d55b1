WITH steps AS (
    SELECT
        upload_id,
        lag(upload_id) OVER (PARTITION BY object_key ORDER BY uploaded_at, upload_id)
            AS previous_upload_id
    FROM uploads
    QUALIFY previous_upload_id IS NOT NULL
),
sizes AS (
    SELECT
        steps.*,
        count(*) FILTER (s.upload_id = steps.upload_id) AS n_new,
        count(*) FILTER (s.upload_id = steps.previous_upload_id) AS n_previous,
        count(DISTINCT (
            store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date
        )) FILTER (s.upload_id IS NOT NULL) AS n_either
    FROM steps
    LEFT JOIN upload_sales AS s ON s.upload_id IN (steps.upload_id, steps.previous_upload_id)
    GROUP BY ALL
)
SELECT
    upload_id,
    previous_upload_id,
    n_either - n_previous AS added_rows,
    n_either - n_new AS removed_rows,
    n_new + n_previous - n_either AS kept_rows
FROM sizes
