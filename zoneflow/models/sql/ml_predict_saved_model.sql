-- uses: kpi_sale_price_by_neighborhood, kpi_income_by_neighborhood, income_line
SELECT id_neighborhood, price, (SELECT intercept + slope * price FROM income_line) AS predicted_rfd, rfd AS known_rfd
FROM kpi_sale_price_by_neighborhood LEFT JOIN kpi_income_by_neighborhood USING (id_neighborhood)
WHERE id_neighborhood IS NOT NULL AND price IS NOT NULL
