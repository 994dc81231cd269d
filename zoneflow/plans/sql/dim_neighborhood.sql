-- uses: district_links
SELECT id_neighborhood, coalesce(ne, neighborhood) AS name, id_district
FROM rent_lookup_neighborhood FULL JOIN income_lookup_neighborhood USING (place_id)
JOIN district_links ON id_neighborhood = place_id
