-- uses: current_adverts
SELECT *, if(eur_m2 < q1, 'low', 'high') AS outlier_side
FROM (
    SELECT property_code, id_neighborhood, price / size AS eur_m2,
        quantile_cont(price / size, 0.25) OVER (PARTITION BY id_neighborhood) AS q1,
        quantile_cont(price / size, 0.75) OVER (PARTITION BY id_neighborhood) AS q3
    FROM current_adverts
    WHERE id_neighborhood IS NOT NULL AND operation = 'sale' AND price > 0 AND size > 0
)
WHERE greatest(q1 - eur_m2, eur_m2 - q3) > 1.5 * (q3 - q1) + 0.000001
