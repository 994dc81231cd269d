-- uses: yearly_income
SELECT id_neighborhood, count(*) AS year_count, max(year) AS last_year,
    regr_intercept(rfd, year) + regr_slope(rfd, year) * max(year) AS trend_rfd,
    regr_intercept(rfd, year) + regr_slope(rfd, year) * (max(year) + 1) AS forecast_rfd
FROM yearly_income
WHERE year BETWEEN 1900 AND 2100
GROUP BY id_neighborhood
HAVING year_count >= 2
