-- uses: format_listings
SELECT id_district, amenity, count(*) FILTER (flag) AS rows_with, count(*) FILTER (NOT flag) AS rows_without,
    count(*) FILTER (flag IS NULL) AS rows_unknown, avg(eur_m2) FILTER (flag) AS eur_m2_with,
    avg(eur_m2) FILTER (NOT flag) AS eur_m2_without, eur_m2_with / eur_m2_without AS price_ratio
FROM (
    SELECT id_district, price / size AS eur_m2, unnest(['lift', 'exterior', 'parking']) AS amenity,
        unnest([has_lift, exterior, (parking_space ->> 'has_parking')::BOOLEAN]) AS flag
    FROM format_listings
    WHERE id_district IS NOT NULL AND operation = 'sale' AND property_type = 'flat' AND price > 0 AND size > 0
)
GROUP BY id_district, amenity
