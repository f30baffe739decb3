-- All pairs of documents that share 85% of their three-word shingles, and their components.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward)
        AS shingle
    FROM (
        SELECT doc_id, len(words) AS total, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM worded)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(total - 2, 1)
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT pairs.doc_id, other
    FROM (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL) AS pairs
    JOIN sizes x ON x.doc_id = pairs.doc_id JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT l.other, r.other FROM reached r JOIN links l USING (doc_id) WHERE r.other < l.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
