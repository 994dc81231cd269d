-- uses: format_listings, kpi_income_by_neighborhood
SELECT id_neighborhood, avg(price) AS mean_price, avg(size) AS mean_size, median(price / size) AS median_eur_m2,
    count(*) FILTER (has_lift) / count(*) AS lift_share, any_value(rfd) AS known_rfd
FROM format_listings LEFT JOIN kpi_income_by_neighborhood USING (id_neighborhood)
WHERE id_neighborhood IS NOT NULL AND operation = 'sale' AND price > 0 AND size > 0
GROUP BY id_neighborhood
