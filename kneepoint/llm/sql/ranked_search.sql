-- The twenty documents with the highest integer BM25 score for each benchmark item.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
),
terms AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
        (sum(count(*)) OVER (PARTITION BY id))::BIGINT AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms
    WHERE side = 'document'
    GROUP BY id, term
),
corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf)::BIGINT AS n_terms FROM postings
),
scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 12 * (100 - 25 + (25 * n * n_docs) // n_terms)))
    )::BIGINT AS score
    FROM terms JOIN postings USING (term), corpus
    WHERE side = 'item'
    GROUP BY id, doc_id
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
