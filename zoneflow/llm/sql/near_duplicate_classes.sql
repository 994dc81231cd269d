WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id,
            unnest(list_transform(range(greatest(len(words) - 4, 1)), lambda i: words[i + 1:i + 5])) AS run
        FROM texts
    )
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM runs a JOIN runs b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT a AS doc_id, b AS other FROM links
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) - 1 FROM links WHERE a = doc_id) AS n_links
FROM reached
GROUP BY doc_id
