WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM words
    QUALIFY len(five) = 5
), repeated AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           len(lines) AS n_lines,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           len(regexp_extract_all(text, '[\p{L}\p{M}]')) AS n_letters
    FROM texts LEFT JOIN covered USING (row_no)
)
SELECT * EXCLUDE (n_lines, n_capitals, n_letters),
       NOT base_failed AND word_chars BETWEEN 2 * n_words AND 20 * n_words
           AND 10 * n_symbols <= n_words AND 2 * n_dup_lines < n_lines
           AND 2 * n_capitals <= word_chars AND 5 * n_letters >= 2 * word_chars AS kept
FROM measured
