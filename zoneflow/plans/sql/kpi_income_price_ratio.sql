-- uses: format_income, format_prices, dim_district, neighborhood_names
SELECT i.year, d.name AS district, n.neighborhood, rfd, pop AS population,
    new_eur_m2, new_keur, total_eur_m2, total_keur, used_eur_m2, used_keur,
    coalesce(floor(rfd / nullif(total_eur_m2, 0) * 10000 + 0.5) / 10000, 0) AS kpi
FROM format_income i
JOIN format_prices p ON p.id_neighborhood = i.id_neighborhood AND p.any_year = i.year::VARCHAR
JOIN dim_district d ON d.id_district = i.id_district
JOIN neighborhood_names n ON n.id_neighborhood = i.id_neighborhood
