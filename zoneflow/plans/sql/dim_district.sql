SELECT place_id AS id_district, coalesce(di, district) AS name
FROM rent_lookup_district FULL JOIN income_lookup_district USING (place_id)
