-- uses: source_names, place_aliases
SELECT source_table, district, neighborhood, d.place_id AS id_district, n.place_id AS id_neighborhood,
    count(*) AS row_count
FROM source_names
LEFT JOIN place_aliases d ON d.lookup_side = side AND d.place_level = 'district' AND d.spelling = district
LEFT JOIN place_aliases n ON n.lookup_side = side AND n.place_level = 'neighborhood' AND n.spelling = neighborhood
GROUP BY ALL
