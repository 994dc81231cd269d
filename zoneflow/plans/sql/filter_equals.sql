-- uses: stamp_extract_date
SELECT * FROM stamp_extract_date WHERE operation = 'sale' AND property_type = 'flat'
