-- uses: format_prices
SELECT any_year, id_district, avg(total_eur_m2) AS total_eur_m2 FROM format_prices GROUP BY ALL
