-- uses: located_adverts, advert_distances
SELECT property_code, proposed_id, nearest_code, distance_m
FROM located_adverts
LEFT JOIN (
    SELECT a.property_code, b.id_neighborhood AS proposed_id, b.property_code AS nearest_code, distance_m
    FROM advert_distances
    WHERE b.id_neighborhood IS NOT NULL AND distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY a.property_code ORDER BY distance_m, b.property_code) = 1
) USING (property_code)
WHERE id_neighborhood IS NULL
