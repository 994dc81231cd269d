-- uses: first_by_priority, district_links
SELECT id_neighborhood, name, id_district FROM first_by_priority JOIN district_links ON id_neighborhood = place_id
