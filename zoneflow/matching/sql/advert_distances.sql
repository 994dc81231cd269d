-- uses: located_adverts
-- Haversine distances between different adverts that are less than 0.01 degrees, or 1.1 km, apart in latitude.
SELECT a, b, round(2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))))::INT AS distance_m
FROM located_adverts a JOIN located_adverts b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
WHERE a.property_code <> b.property_code
