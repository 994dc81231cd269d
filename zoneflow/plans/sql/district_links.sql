-- The distinct links from a neighborhood to a district that either side lists.
SELECT * FROM (
    SELECT unnest(ne_id) AS id_neighborhood, place_id AS id_district FROM rent_lookup_district
    UNION
    SELECT unnest(neighborhood_id), place_id FROM income_lookup_district
)
WHERE id_neighborhood IS NOT NULL
