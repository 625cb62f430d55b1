WITH selling AS (
    SELECT
        store_id,
        count(*) AS n_sales,
        count(*) FILTER (NOT EXISTS (
            SELECT 1
            FROM stores
            WHERE stores.store_id = sales.store_id
                AND date BETWEEN coalesce(opened_on, date) AND coalesce(closed_on, date)
        ) AND date IS NOT NULL) AS n_outside
    FROM sales
    GROUP BY store_id
),
listed AS (SELECT store_id, count(*) AS n_listed FROM stores GROUP BY ALL)
SELECT
    store_id,
    coalesce(n_listed, 0) AS n_entries,
    coalesce(n_sales, 0) AS n_rows,
    if(n_entries = 0, 0, coalesce(n_outside, 0)) AS shut_rows,
    CASE
        WHEN n_entries = 0 THEN 'unlisted'
        WHEN n_rows = 0 THEN 'no_sales'
        WHEN shut_rows > 0 THEN 'sold_while_shut'
        ELSE 'ok'
    END AS status
FROM selling
FULL JOIN listed USING (store_id)
