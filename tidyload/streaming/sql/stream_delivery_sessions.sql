WITH paused AS (
    SELECT
        store_id,
        arrived_at,
        arrived_at - lag(arrived_at) OVER (PARTITION BY store_id ORDER BY arrived_at) AS pause
    FROM repaired
    WHERE origin = 'feed' AND store_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY store_id ORDER BY arrived_at) AS session_no
    FROM paused
)
SELECT store_id, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS n_rows
FROM numbered
GROUP BY store_id, session_no
