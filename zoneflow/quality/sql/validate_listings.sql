SELECT property_code, snapshot_folder, price, concat_ws(',',
    CASE WHEN price IS NULL OR price <= 0 THEN 'price' END,
    CASE WHEN size IS NULL OR size <= 0 THEN 'size' END,
    CASE WHEN operation IS NULL OR operation NOT IN ('sale', 'rent') THEN 'operation' END,
    CASE WHEN coalesce(trim(district, ' '), '') = '' OR coalesce(trim(neighborhood, ' '), '') = '' THEN 'place' END,
    CASE WHEN latitude IS NULL OR longitude IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180
              OR (latitude = 0 AND longitude = 0) THEN 'location' END) AS reasons
FROM listings
WHERE reasons <> ''
