-- uses: format_listings, dim_district, neighborhood_names
SELECT year(extract_date)::INT AS year, month(extract_date)::INT AS month, id_district, id_neighborhood,
    d.name AS district, n.neighborhood, avg(price) AS price, count(*) AS row_count, count(price) AS priced_rows
FROM format_listings JOIN dim_district d USING (id_district) JOIN neighborhood_names n USING (id_neighborhood)
WHERE operation = 'sale' AND property_type = 'flat'
GROUP BY ALL
