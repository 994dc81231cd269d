-- uses: format_listings
WITH flats AS (
    SELECT year(extract_date)::INT AS year, id_district, id_neighborhood, price
    FROM format_listings
    WHERE operation = 'sale' AND property_type = 'flat' AND price > 0
      AND id_district IS NOT NULL AND id_neighborhood IS NOT NULL
)
SELECT year, id_district,
    (row_number() OVER (PARTITION BY year, id_district ORDER BY price DESC, id_neighborhood))::INT AS price_rank,
    id_neighborhood, price, row_count, price / district_price AS district_ratio
FROM (SELECT year, id_district, id_neighborhood, avg(price) AS price, count(*) AS row_count FROM flats GROUP BY ALL)
JOIN (SELECT year, id_district, avg(price) AS district_price FROM flats GROUP BY ALL) USING (year, id_district)
QUALIFY price_rank <= 3
