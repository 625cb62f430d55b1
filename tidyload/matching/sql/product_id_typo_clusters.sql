WITH RECURSIVE spellings AS (
    SELECT product_id AS spelling, count(*) AS n_rows
    FROM sales
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
offers AS (SELECT DISTINCT product_id, mrp, cp FROM sales),
links AS (
    SELECT DISTINCT a.product_id AS spelling, b.product_id AS other
    FROM offers AS a
    JOIN offers AS b USING (mrp, cp)
    WHERE levenshtein(a.product_id, b.product_id) = 1
),
reached (spelling, other) AS (
    SELECT spelling, spelling FROM spellings
    UNION
    SELECT reached.spelling, links.other FROM reached JOIN links ON links.spelling = reached.other
)
SELECT
    own.spelling AS product_id,
    own.n_rows,
    first(member.spelling ORDER BY member.n_rows DESC, member.spelling) AS canonical_id,
    count(*) AS cluster_size
FROM reached
JOIN spellings AS own ON own.spelling = reached.spelling
JOIN spellings AS member ON member.spelling = reached.other
GROUP BY ALL
