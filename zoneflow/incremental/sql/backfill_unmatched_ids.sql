-- uses: format_listings, unpivot_aliases
SELECT property_code, extract_date, neighborhood, place_id AS id_neighborhood, count(*) AS row_count
FROM format_listings
JOIN unpivot_aliases ON lookup_side = 'income' AND place_level = 'neighborhood' AND spelling = neighborhood
WHERE format_listings.id_neighborhood IS NULL AND id_count = 1
GROUP BY ALL
