-- uses: format_listings
SELECT id_neighborhood, avg(price) AS price FROM format_listings WHERE operation = 'sale' GROUP BY ALL
