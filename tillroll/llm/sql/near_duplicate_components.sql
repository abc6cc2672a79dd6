-- uses: document_words
-- Groups of near duplicates, from comparing all documents that share a pair of words.
WITH RECURSIVE lowered AS (
    SELECT doc_id,
           list_transform(
               words, lambda word: translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           ) AS words
    FROM document_words
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM lowered
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM placed QUALIFY place < greatest(n_words - 1, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM lowered LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
