SELECT place_id, ne AS name, 1 AS priority FROM rent_lookup_neighborhood
UNION ALL SELECT place_id, neighborhood, 2 FROM income_lookup_neighborhood
