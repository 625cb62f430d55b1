WITH unlisted AS (
    SELECT
        store_id,
        count(*) AS n_rows,
        nullif(upper(regexp_replace(store_id, '[^A-Za-z0-9]', '', 'g')), '') AS code
    FROM sales
    WHERE store_id NOT IN (SELECT store_id FROM stores)
    GROUP BY store_id
)
SELECT
    store_id,
    n_rows,
    (
        SELECT CASE WHEN count(DISTINCT stores.store_id) = 1 THEN min(stores.store_id) END
        FROM stores
        WHERE upper(regexp_replace(stores.store_id, '[^A-Za-z0-9]', '', 'g')) = code
    ) AS listed_store_id
FROM unlisted
