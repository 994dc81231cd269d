-- uses: format_income, dim_district, neighborhood_names
SELECT year, id_district, id_neighborhood, name AS district, neighborhood, avg(rfd) AS rfd
FROM format_income JOIN dim_district USING (id_district) JOIN neighborhood_names USING (id_neighborhood)
GROUP BY ALL
