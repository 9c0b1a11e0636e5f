SELECT listing_id, snapshot_date, f.market_id, f.host_id, last_scraped, price, minimum_nights,
    maximum_nights, availability_365, occupancy_rate, estimated_revenue,
    COLUMNS('^review_scores_'), reviews_per_month, has_availability, instant_bookable,
    number_of_reviews, number_of_reviews_ltm,
    h.* EXCLUDE (host_id),
    property_type, room_type, accommodates, bathrooms_text, bedrooms, beds,
    neighbourhood_cleansed, neighbourhood_group_cleansed, latitude, longitude,
    day(last_scraped)::INT AS day, month(last_scraped)::INT AS month,
    monthname(last_scraped) AS month_name, quarter(last_scraped)::INT AS quarter,
    year(last_scraped)::INT AS year,
    CASE WHEN month(last_scraped) IN (12, 1, 2) THEN 'Summer'
         WHEN month(last_scraped) IN (3, 4, 5) THEN 'Autumn'
         WHEN month(last_scraped) IN (6, 7, 8) THEN 'Winter'
         WHEN month(last_scraped) IN (9, 10, 11) THEN 'Spring' END AS season,
    w.* EXCLUDE (record_id, market_id, weather_date)
FROM facts f
LEFT JOIN hosts h ON h.host_id = f.host_id
LEFT JOIN weather_days w ON w.market_id = f.market_id AND w.weather_date = f.last_scraped
