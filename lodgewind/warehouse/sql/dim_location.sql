SELECT DISTINCT
    md5(array_to_string([
        coalesce(strlen(part) || ':' || part, '-')
        FOR part IN [
            neighbourhood_cleansed, neighbourhood_group_cleansed, latitude::TEXT, longitude::TEXT
        ]
    ], '')) AS location_id,
    neighbourhood_cleansed, neighbourhood_group_cleansed, latitude, longitude
FROM listings_raw
