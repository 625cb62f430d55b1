WITH RECURSIVE spellings AS (
    SELECT store_location AS spelling, count(*) AS n_rows
    FROM sales
    WHERE store_location IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT a.spelling, b.spelling AS other
    FROM spellings AS a
    JOIN spellings AS b ON CASE
        WHEN abs(length(a.spelling) - length(b.spelling)) <= 1
            THEN levenshtein(lower(a.spelling), lower(b.spelling)) <= 1
    END
),
reached (spelling, other) AS (
    SELECT spelling, spelling FROM spellings
    UNION
    SELECT reached.spelling, links.other FROM reached JOIN links ON links.spelling = reached.other
)
SELECT
    own.spelling AS store_location,
    own.n_rows,
    first(member.spelling ORDER BY member.n_rows DESC, member.spelling) AS canonical_location,
    count(*) AS cluster_size
FROM reached
JOIN spellings AS own ON own.spelling = reached.spelling
JOIN spellings AS member ON member.spelling = reached.other
GROUP BY ALL
