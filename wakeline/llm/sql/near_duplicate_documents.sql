WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
           END AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT links.doc_id, reached_id FROM links JOIN reached ON reached.doc_id = other_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached_id) AS component_id,
       doc_id = min(reached_id) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
