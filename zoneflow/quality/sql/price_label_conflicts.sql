-- uses: parse_number, place_aliases
SELECT any_year, place_id AS id_neighborhood, preu_mitja_habitatge, count(*) AS row_count,
    count(DISTINCT amount) AS value_count, min(amount) AS lowest, max(amount) AS highest
FROM parse_number
JOIN place_aliases ON lookup_side = 'income' AND place_level = 'neighborhood' AND spelling = nom_barri
WHERE amount IS NOT NULL AND any_year IS NOT NULL AND preu_mitja_habitatge IS NOT NULL
GROUP BY ALL
HAVING value_count > 1
