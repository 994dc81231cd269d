-- uses: place_aliases
SELECT property_code, snapshot_folder, neighborhood, place_id AS id_neighborhood
FROM listings
LEFT JOIN place_aliases ON lookup_side = 'rent' AND place_level = 'neighborhood' AND spelling = neighborhood
