-- uses: dated_listings
SELECT property_code, extract_date, max(price) AS price FROM dated_listings GROUP BY ALL
