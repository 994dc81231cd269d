-- uses: format_listings
SELECT property_code, min(extract_date) OVER (PARTITION BY property_code) AS first_seen, extract_date AS last_seen,
    price, size, rooms, operation, property_type, id_district, id_neighborhood, latitude, longitude
FROM format_listings
QUALIFY row_number() OVER (
    PARTITION BY property_code
    ORDER BY extract_date DESC, price DESC NULLS LAST, size DESC NULLS LAST, rooms DESC NULLS LAST,
        operation DESC NULLS LAST, property_type DESC NULLS LAST, id_district DESC NULLS LAST,
        id_neighborhood DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
