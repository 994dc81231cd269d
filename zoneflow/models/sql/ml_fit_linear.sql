-- uses: complete_features, income_line
SELECT count(*) AS row_count, any_value(slope) AS slope, any_value(intercept) AS intercept,
    sqrt(avg(error * error)) AS rmse, CASE WHEN min(rfd) < max(rfd) THEN 1 - avg(error * error) / var_pop(rfd) END AS r2
FROM (
    SELECT rfd, (SELECT slope FROM income_line) AS slope, (SELECT intercept FROM income_line) AS intercept,
        rfd - (SELECT intercept + slope * price FROM income_line) AS error
    FROM complete_features
)
