-- uses: pivot_measures, place_aliases
SELECT any_year, d.place_id AS id_district, nom_districte, n.place_id AS id_neighborhood, nom_barri,
    new_eur_m2, new_keur, total_eur_m2, total_keur, used_eur_m2, used_keur
FROM pivot_measures
LEFT JOIN place_aliases d ON d.lookup_side = 'income' AND d.place_level = 'district' AND d.spelling = nom_districte
LEFT JOIN place_aliases n ON n.lookup_side = 'income' AND n.place_level = 'neighborhood' AND n.spelling = nom_barri
