-- uses: format_prices
SELECT any_year, id_district, id_neighborhood, total_eur_m2 FROM format_prices
