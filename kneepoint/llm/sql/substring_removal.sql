-- Each document without the words of the 35-word windows that occur more than once.
WITH texts AS (
    SELECT row_number() OVER () AS document, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT document, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *,
        CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeat FROM windows
), kept AS (
    SELECT document, place, word
    FROM repeats
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY document ORDER BY place ROWS 34 PRECEDING)
), rests AS (
    SELECT document, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM kept
    GROUP BY document
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (document)
