SELECT listing_id, snapshot_date, f.market_id, host_id,
    md5(array_to_string([
        coalesce(strlen(part) || ':' || part, '-')
        FOR part IN [
            property_type, room_type, accommodates::TEXT, bathrooms_text, bedrooms::TEXT, beds::TEXT
        ]
    ], '')) AS property_id,
    room_type,
    md5(array_to_string([
        coalesce(strlen(part) || ':' || part, '-')
        FOR part IN [
            neighbourhood_cleansed, neighbourhood_group_cleansed, latitude::TEXT, longitude::TEXT
        ]
    ], '')) AS location_id,
    last_scraped,
    md5(strlen(w.market_id::TEXT) || ':' || w.market_id || '10:' || weather_date) AS weather_id,
    price, minimum_nights, maximum_nights, availability_365, occupancy_rate, estimated_revenue,
    COLUMNS('^review_scores_'), reviews_per_month, has_availability, instant_bookable,
    number_of_reviews, number_of_reviews_ltm
FROM facts f
LEFT JOIN weather_days w ON w.market_id = f.market_id AND w.weather_date = f.last_scraped
