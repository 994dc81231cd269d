-- Every distinct spelling of every place, by side and level.
SELECT DISTINCT * FROM (
    SELECT 'rent' AS lookup_side, 'district' AS place_level, unnest([di, di_n, di_re]) AS spelling, place_id
    FROM rent_lookup_district
    UNION ALL
    SELECT 'rent', 'neighborhood', unnest([ne, ne_n, ne_re]), place_id
    FROM rent_lookup_neighborhood
    UNION ALL
    SELECT 'income', 'district', unnest([district, district_name, district_reconciled]), place_id
    FROM income_lookup_district
    UNION ALL
    SELECT 'income', 'neighborhood', unnest([neighborhood, neighborhood_name, neighborhood_reconciled]), place_id
    FROM income_lookup_neighborhood
)
WHERE spelling IS NOT NULL
