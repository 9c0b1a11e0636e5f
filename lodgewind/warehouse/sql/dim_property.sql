SELECT DISTINCT
    md5(array_to_string([
        coalesce(strlen(part) || ':' || part, '-')
        FOR part IN [
            property_type, room_type, accommodates::TEXT, bathrooms_text, bedrooms::TEXT, beds::TEXT
        ]
    ], '')) AS property_id,
    property_type, room_type, accommodates, bathrooms_text, bedrooms, beds
FROM listings_raw
