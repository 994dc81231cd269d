-- uses: conform_to_schema, place_aliases
SELECT DISTINCT adverts.* REPLACE (d.place_id AS id_district, n.place_id AS id_neighborhood)
FROM conform_to_schema adverts
LEFT JOIN place_aliases d ON d.lookup_side = 'rent' AND d.place_level = 'district' AND d.spelling = district
LEFT JOIN place_aliases n ON n.lookup_side = 'rent' AND n.place_level = 'neighborhood' AND n.spelling = neighborhood
