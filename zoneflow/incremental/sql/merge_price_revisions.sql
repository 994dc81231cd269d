-- uses: parse_number, scan_csv_header, place_aliases
WITH ids AS (
    SELECT spelling AS nom_barri, place_id AS id_neighborhood
    FROM place_aliases WHERE lookup_side = 'income' AND place_level = 'neighborhood'
), base AS (
    SELECT any_year, id_neighborhood, preu_mitja_habitatge, max(amount) AS base_amount
    FROM parse_number JOIN ids USING (nom_barri)
    GROUP BY ALL
), revisions AS (
    SELECT any_year, id_neighborhood, preu_mitja_habitatge, TRY_CAST(valor AS DOUBLE) AS new_amount, line_id
    FROM scan_csv_header JOIN price_lines USING (line_id) JOIN ids USING (nom_barri)
    WHERE valor = 'NA'
       OR (regexp_full_match(valor, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(new_amount))
    QUALIFY row_number() OVER (
        PARTITION BY any_year, id_neighborhood, preu_mitja_habitatge ORDER BY file_name DESC, line_id DESC) = 1
)
SELECT any_year, id_neighborhood, preu_mitja_habitatge, if(line_id IS NULL, base_amount, new_amount) AS amount,
    base_amount, line_id
FROM base FULL JOIN revisions USING (any_year, id_neighborhood, preu_mitja_habitatge)
WHERE amount IS NOT NULL AND any_year IS NOT NULL AND preu_mitja_habitatge IS NOT NULL
