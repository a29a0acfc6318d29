WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
), shingled AS (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT *, string_agg(word, ' ') OVER (
              PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
          ) AS shingle
          FROM placed)
    WHERE place <= greatest(n_words - 4, 1)
), set_sizes AS (
    SELECT doc_id, count(*) AS n FROM shingled GROUP BY doc_id
), intersections AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingled x JOIN shingled y USING (shingle)
    GROUP BY ALL
), near AS (
    SELECT a, b
    FROM intersections JOIN set_sizes x ON x.doc_id = a JOIN set_sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN near ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id
FROM documents
LEFT JOIN set_sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
