-- All pairs of names with a trigram similarity of 0.6 or more. The approximate job may miss a few of them.
WITH names AS (
    SELECT 'portal' AS side, neighborhood AS name FROM listings UNION SELECT 'office', neigh_name FROM income_series
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY side, name) AS gram_count
    FROM (
        SELECT DISTINCT side, name,
            translate(name[i:i + 2], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS gram
        FROM (SELECT *, unnest(generate_series(1, length(name) - 2)) AS i FROM names)
    )
)
SELECT p.name AS portal_name, o.name AS office_name, count(*) / (p.gram_count + o.gram_count - count(*)) AS similarity
FROM grams p JOIN grams o USING (gram)
WHERE p.side = 'portal' AND o.side = 'office'
GROUP BY p.name, o.name, p.gram_count, o.gram_count
HAVING similarity >= 0.6
