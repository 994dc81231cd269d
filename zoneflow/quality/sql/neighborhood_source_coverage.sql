-- uses: format_listings, format_income, format_prices, dim_neighborhood
SELECT *,
    CASE WHEN NOT has_parent THEN 'no_parent' WHEN sale_rows = 0 THEN 'no_sales'
         WHEN income_rows = 0 THEN 'no_income' ELSE 'included' END AS model_status
FROM (
    SELECT place_id AS id_neighborhood,
        (SELECT count(*) FROM format_listings l WHERE l.id_neighborhood = place_id AND operation = 'sale') AS sale_rows,
        (SELECT count(*) FROM format_income i WHERE i.id_neighborhood = place_id) AS income_rows,
        (SELECT count(*) FROM format_prices p WHERE p.id_neighborhood = place_id) AS price_rows,
        EXISTS (FROM dim_neighborhood n WHERE n.id_neighborhood = place_id) AS has_parent
    FROM (SELECT place_id FROM rent_lookup_neighborhood UNION SELECT place_id FROM income_lookup_neighborhood)
)
