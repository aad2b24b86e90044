-- The groups of documents that links of 85% shared five-word shingles connect, from a comparison of all pairs.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM held one JOIN held other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, neighbour FROM reached JOIN links ON links.doc_id = node
)
SELECT doc_id, len(shingles) AS n_shingles, min(node) AS component_id, min(node) = doc_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
