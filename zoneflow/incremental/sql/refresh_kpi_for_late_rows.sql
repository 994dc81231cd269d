-- uses: first_landings, dim_neighborhood
SELECT year(extract_date)::INT AS year, month(extract_date)::INT AS month, id_district, id_neighborhood,
    count(*) FILTER (first_landed < '2022-10-04') AS rows_before, count(*) AS rows_after,
    avg(price) FILTER (first_landed < '2022-10-04') AS price_before, avg(price) AS price_after
FROM first_landings
WHERE operation = 'sale' AND property_type = 'flat' AND id_district IS NOT NULL
  AND id_neighborhood IN (SELECT id_neighborhood FROM dim_neighborhood)
GROUP BY ALL
HAVING rows_after > rows_before
