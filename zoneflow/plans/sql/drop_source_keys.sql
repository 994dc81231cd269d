-- uses: place_aliases
SELECT district_name, neigh_name, d.place_id AS id_district, n.place_id AS id_neighborhood
FROM income_series
LEFT JOIN place_aliases d ON d.lookup_side = 'income' AND d.place_level = 'district' AND d.spelling = district_name
LEFT JOIN place_aliases n ON n.lookup_side = 'income' AND n.place_level = 'neighborhood' AND n.spelling = neigh_name
