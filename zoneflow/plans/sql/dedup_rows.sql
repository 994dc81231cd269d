-- uses: dated_listings
SELECT property_code, extract_date, operation, property_type, price, size, district, neighborhood
FROM (SELECT DISTINCT * FROM dated_listings)
