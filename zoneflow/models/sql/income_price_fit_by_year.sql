-- uses: kpi_income_price_ratio
SELECT year, count(*) AS row_count,
    CASE WHEN count(DISTINCT total_eur_m2) > 1 THEN regr_slope(rfd, total_eur_m2) END AS slope,
    CASE WHEN count(DISTINCT total_eur_m2) > 1 THEN regr_intercept(rfd, total_eur_m2) END AS intercept,
    CASE WHEN count(DISTINCT total_eur_m2) > 1 AND count(DISTINCT rfd) > 1 THEN corr(rfd, total_eur_m2) END
        AS correlation
FROM kpi_income_price_ratio
WHERE rfd IS NOT NULL AND total_eur_m2 > 0
GROUP BY year
