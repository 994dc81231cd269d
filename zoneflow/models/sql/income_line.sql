-- uses: complete_features
SELECT CASE WHEN min(price) < max(price) THEN regr_slope(rfd, price) END AS slope,
    CASE WHEN min(price) < max(price) THEN regr_intercept(rfd, price) END AS intercept
FROM complete_features
