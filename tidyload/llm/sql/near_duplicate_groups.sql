WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT row_no,
           concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM words
    WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS peer
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT row_no, doc_id AS reached FROM texts
    UNION
    SELECT peer, reached FROM reachable JOIN links USING (row_no)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts
JOIN (SELECT row_no, min(reached) AS component_id FROM reachable GROUP BY row_no) USING (row_no)
LEFT JOIN (SELECT DISTINCT row_no, size FROM sized) USING (row_no)
