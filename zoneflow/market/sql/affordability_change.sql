-- uses: yearly_income, format_prices
SELECT id_neighborhood, count(*) AS year_count, min(year) AS first_year, max(year) AS last_year,
    exp(regr_slope(ln(price), year)) - 1 AS price_growth, exp(regr_slope(ln(rfd), year)) - 1 AS income_growth,
    exp(regr_slope(ln(price / rfd), year)) - 1 AS pressure
FROM yearly_income
JOIN (
    SELECT id_neighborhood, any_year, avg(total_eur_m2) AS price FROM format_prices WHERE total_eur_m2 > 0 GROUP BY ALL
) USING (id_neighborhood)
WHERE any_year = year::VARCHAR AND rfd > 0
GROUP BY id_neighborhood
HAVING year_count >= 3
