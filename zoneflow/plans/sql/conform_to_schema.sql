-- uses: dated_listings
SELECT address, bathrooms, country, to_json(detailed_type)::VARCHAR AS detailed_type, distance, district, exterior,
    external_reference, extract_date, floor, has_360, has_3d_tour, has_lift, has_plan, has_staging, has_video,
    NULL::VARCHAR AS id_district, NULL::VARCHAR AS id_neighborhood, latitude, longitude, municipality, neighborhood,
    new_development, new_development_finished, num_photos, operation, to_json(parking_space)::VARCHAR AS parking_space,
    price, price_by_area, property_code, property_type, province, rooms, show_address, size, status,
    to_json(suggested_texts)::VARCHAR AS suggested_texts, thumbnail, top_new_development, url
FROM dated_listings
