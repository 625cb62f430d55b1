WITH days AS (
    SELECT DISTINCT ON (product_id, valid_from)
        *, (withdrawn, product_category, mrp, cp) AS state
    FROM updates
    ORDER BY received_at DESC, update_id DESC
),
periods AS (
    SELECT
        *,
        (
            SELECT min(later.valid_from)
            FROM days AS later
            WHERE later.product_id = days.product_id
                AND later.valid_from > days.valid_from
                AND later.state IS DISTINCT FROM days.state
        ) AS valid_to
    FROM days
    WHERE NOT withdrawn
)
SELECT product_id, min(valid_from) AS valid_from, valid_to, product_category, mrp, cp
FROM periods
GROUP BY ALL
