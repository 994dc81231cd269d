-- uses: format_listings
SELECT url, extract_date, id_neighborhood, neighborhood, address, price, rooms, has_lift FROM format_listings
