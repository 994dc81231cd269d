-- uses: kpi_sale_price_by_neighborhood, kpi_income_by_neighborhood, neighborhood_names
SELECT id_neighborhood, neighborhood, price, rfd
FROM kpi_sale_price_by_neighborhood
JOIN kpi_income_by_neighborhood USING (id_neighborhood)
JOIN neighborhood_names USING (id_neighborhood)
