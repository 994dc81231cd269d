SELECT id_neighborhood, id_district, bool_or(side = 'rent') AS in_rent, bool_or(side = 'income') AS in_income
FROM (
    SELECT unnest(ne_id) AS id_neighborhood, place_id AS id_district, 'rent' AS side FROM rent_lookup_district
    UNION ALL
    SELECT unnest(neighborhood_id), place_id, 'income' FROM income_lookup_district
)
WHERE id_neighborhood IS NOT NULL
GROUP BY ALL
