WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS words FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
),
grams AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS gram
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR position = 1
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams
),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a
    JOIN sized b ON a.gram = b.gram AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       min(origin) AS component_id,
       min(origin) = doc_id AS kept
FROM reached
GROUP BY doc_id
