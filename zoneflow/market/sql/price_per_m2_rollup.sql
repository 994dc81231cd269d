-- uses: format_listings
SELECT year,
    CASE grouping(id_district, id_neighborhood) WHEN 0 THEN 'neighborhood' WHEN 1 THEN 'district' ELSE 'all' END
        AS rollup_level,
    id_district, id_neighborhood, count(*) AS row_count, count(DISTINCT property_code) AS adverts,
    avg(price) AS mean_price, sum(price) / sum(size) AS eur_m2
FROM (SELECT *, year(extract_date)::INT AS year FROM format_listings)
WHERE operation = 'sale' AND price > 0 AND size > 0
GROUP BY year, ROLLUP (id_district, id_neighborhood)
