-- uses: complete_features, dim_neighborhood
WITH placed AS (
    SELECT id_neighborhood, price, rfd, min(id_district) AS id_district
    FROM complete_features JOIN dim_neighborhood USING (id_neighborhood)
    GROUP BY ALL
), lines AS (
    SELECT d.id_district, count(price) AS train_rows,
        CASE WHEN min(price) < max(price) THEN regr_slope(rfd, price) END AS slope,
        CASE WHEN min(price) < max(price) THEN regr_intercept(rfd, price) END AS intercept
    FROM (SELECT DISTINCT id_district FROM placed) d LEFT JOIN placed others ON others.id_district <> d.id_district
    GROUP BY d.id_district
)
SELECT id_district, train_rows, count(*) AS test_rows, slope, intercept,
    sqrt(avg(pow(rfd - intercept - slope * price, 2))) AS rmse
FROM placed JOIN lines USING (id_district)
GROUP BY id_district, train_rows, slope, intercept
