-- uses: kpi_sale_price_by_neighborhood, kpi_income_by_neighborhood
SELECT * FROM kpi_sale_price_by_neighborhood JOIN kpi_income_by_neighborhood USING (id_neighborhood)
