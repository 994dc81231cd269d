-- uses: format_income, dim_district, neighborhood_names
SELECT year, name AS district, neighborhood, rfd, pop
FROM format_income JOIN dim_district USING (id_district) JOIN neighborhood_names USING (id_neighborhood)
