-- The pair of place names in each row of the three sources.
SELECT 'listings' AS source_table, 'rent' AS side, district, neighborhood FROM listings
UNION ALL SELECT 'income_series', 'income', district_name, neigh_name FROM income_series
UNION ALL SELECT 'price_measures', 'income', nom_districte, nom_barri FROM price_measures
