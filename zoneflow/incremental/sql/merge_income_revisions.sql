-- uses: format_income, scan_json_lines, place_aliases
WITH base AS (
    SELECT * FROM format_income
    WHERE id_neighborhood IS NOT NULL AND year IS NOT NULL AND rfd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_neighborhood, year ORDER BY rfd DESC, pop DESC NULLS LAST) = 1
), revisions AS (
    SELECT place_id AS id_neighborhood, year, rfd, pop, line_id
    FROM scan_json_lines JOIN income_lines USING (line_id)
    JOIN place_aliases ON lookup_side = 'income' AND place_level = 'neighborhood' AND spelling = neigh_name
    WHERE year IS NOT NULL AND rfd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place_id, year ORDER BY file_name DESC, line_id DESC, entry_no DESC) = 1
)
SELECT id_neighborhood, year, coalesce(revisions.rfd, base.rfd) AS rfd,
    if(line_id IS NULL, base.pop, revisions.pop) AS pop,
    CASE WHEN line_id IS NULL THEN 'kept' WHEN base.rfd IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action,
    line_id
FROM base FULL JOIN revisions USING (id_neighborhood, year)
