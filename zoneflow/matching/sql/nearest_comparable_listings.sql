-- uses: advert_distances
SELECT a.property_code,
    (row_number() OVER (PARTITION BY a.property_code ORDER BY distance_m, b.property_code))::INT AS comparable_no,
    b.property_code AS comparable_code, distance_m, b.price / b.size AS comparable_eur_m2
FROM advert_distances
WHERE a.operation = 'sale' AND a.price > 0 AND a.size > 0 AND b.operation = 'sale' AND b.price > 0 AND b.size > 0
  AND a.property_type = b.property_type AND distance_m <= 500
QUALIFY comparable_no <= 5
