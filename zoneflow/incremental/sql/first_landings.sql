-- uses: place_aliases
-- The formatted advert rows, each with the time at which its first copy landed.
SELECT adverts.*, d.place_id AS id_district, n.place_id AS id_neighborhood
FROM (
    SELECT * EXCLUDE (snapshot_folder, landed_at), strptime(snapshot_folder[:10], '%Y_%m_%d')::DATE AS extract_date,
        min(landed_at) AS first_landed
    FROM listings GROUP BY ALL
) adverts
LEFT JOIN place_aliases d ON d.lookup_side = 'rent' AND d.place_level = 'district' AND d.spelling = district
LEFT JOIN place_aliases n ON n.lookup_side = 'rent' AND n.place_level = 'neighborhood' AND n.spelling = neighborhood
