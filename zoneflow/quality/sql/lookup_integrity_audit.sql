-- uses: unpivot_aliases, district_links
WITH sides AS (
    SELECT 'district' AS place_level, place_id, di AS rent_name, district AS income_name
    FROM rent_lookup_district FULL JOIN income_lookup_district USING (place_id)
    UNION ALL
    SELECT 'neighborhood', place_id, ne, neighborhood
    FROM rent_lookup_neighborhood FULL JOIN income_lookup_neighborhood USING (place_id)
), parents AS (
    SELECT place_id, count(id_district) AS parent_count
    FROM sides LEFT JOIN district_links ON id_neighborhood = place_id
    WHERE place_level = 'neighborhood'
    GROUP BY ALL
)
SELECT place_level, place_id, 'shared_spelling' AS finding FROM unpivot_aliases WHERE id_count > 1
UNION SELECT place_level, place_id, 'rent_only' FROM sides WHERE income_name IS NULL
UNION SELECT place_level, place_id, 'income_only' FROM sides WHERE rent_name IS NULL
UNION SELECT place_level, place_id, 'name_differs' FROM sides WHERE rent_name <> income_name
UNION SELECT 'neighborhood', place_id, 'no_parent' FROM parents WHERE parent_count = 0
UNION SELECT 'neighborhood', place_id, 'several_parents' FROM parents WHERE parent_count > 1
UNION SELECT 'neighborhood', id_neighborhood, 'unknown_child'
      FROM district_links ANTI JOIN parents ON id_neighborhood = place_id
