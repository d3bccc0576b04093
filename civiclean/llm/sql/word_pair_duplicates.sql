-- Compares every two documents that share a word pair, and follows the links to each group's smallest id.
WITH RECURSIVE
    texts AS (
        SELECT
            doc_id,
            regexp_extract_all(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
            ) AS words
        FROM documents
    ),
    sets AS (
        SELECT
            doc_id,
            if(len(words) < 2, words, list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
                AS shingles,
            coalesce(len(shingles), 0) AS size
        FROM texts
    ),
    postings AS (SELECT doc_id, size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM postings a
        JOIN postings b ON a.shingle = b.shingle AND 5 * a.size >= 4 * b.size AND 5 * b.size >= 4 * a.size
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ),
    reachable AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION
        SELECT r.doc_id, l.other FROM reachable r JOIN links l ON l.doc_id = r.other
    )
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id, size
