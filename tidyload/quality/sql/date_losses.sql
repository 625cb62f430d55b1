WITH lost AS (
    SELECT raw.sale_date AS raw_text, trim(raw.sale_date, ' ') AS day, count(*) AS n_rows
    FROM repaired
    WHERE origin = 'export' AND raw.sale_date IS NOT NULL AND date IS NULL
    GROUP BY ALL
),
recovered AS (
    SELECT
        *,
        CASE
            WHEN regexp_matches(day, '^\d{4}-\d\d?-\d\d?($|[ T])')
                THEN try_strptime(regexp_extract(day, '^[0-9-]+'), '%Y-%m-%d')
            WHEN regexp_full_match(day, '\d\d/\d\d/\d{4}') THEN try_strptime(day, '%d/%m/%Y')
            WHEN regexp_full_match(day, '\d{8}') THEN try_strptime(day, '%Y%m%d')
        END::DATE AS any_date
    FROM lost
)
SELECT raw_text, CASE WHEN year(any_date) > 0 THEN any_date END AS recovered_date, n_rows
FROM recovered
