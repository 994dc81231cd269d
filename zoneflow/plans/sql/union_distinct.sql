-- uses: district_links
SELECT * FROM district_links
