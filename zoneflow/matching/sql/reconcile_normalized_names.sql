-- uses: unmatched_place_names, place_aliases
WITH forms AS (
    SELECT spelling, trim(regexp_replace(lower(strip_accents(spelling)), '[^a-z0-9]+', ' ', 'g')) AS normal_form
    FROM (SELECT spelling FROM place_aliases UNION SELECT raw_name FROM unmatched_place_names)
), known AS (
    SELECT * FROM place_aliases JOIN forms USING (spelling) WHERE normal_form <> ''
)
SELECT source_table, u.place_level, raw_name, f.normal_form, count(DISTINCT k.place_id) AS id_count,
    CASE WHEN id_count = 1 THEN min(k.place_id) END AS place_id, row_count
FROM unmatched_place_names u
JOIN forms f ON f.spelling = raw_name
LEFT JOIN known k ON k.normal_form = f.normal_form AND k.place_level = u.place_level
    AND k.lookup_side = if(source_table = 'listings', 'rent', 'income')
GROUP BY source_table, u.place_level, raw_name, f.normal_form, row_count
