-- uses: format_income, format_prices
SELECT i.*, new_eur_m2, new_keur, total_eur_m2, total_keur, used_eur_m2, used_keur
FROM format_income i JOIN format_prices p ON p.id_neighborhood = i.id_neighborhood AND p.any_year = i.year::VARCHAR
