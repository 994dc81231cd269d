-- uses: current_adverts
SELECT id_neighborhood, count(*) FILTER (operation = 'sale') AS sale_adverts,
    count(*) FILTER (operation = 'rent') AS rent_adverts,
    median(price / size) FILTER (operation = 'sale') AS sale_eur_m2,
    median(price / size) FILTER (operation = 'rent') AS rent_eur_m2, 12 * rent_eur_m2 / sale_eur_m2 AS gross_yield
FROM current_adverts
WHERE id_neighborhood IS NOT NULL AND price > 0 AND size > 0
GROUP BY id_neighborhood
HAVING sale_adverts > 0 AND rent_adverts > 0
