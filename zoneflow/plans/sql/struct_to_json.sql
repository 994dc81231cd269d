SELECT property_code, to_json(detailed_type)::VARCHAR AS detailed_type,
    to_json(parking_space)::VARCHAR AS parking_space, to_json(suggested_texts)::VARCHAR AS suggested_texts
FROM listings
