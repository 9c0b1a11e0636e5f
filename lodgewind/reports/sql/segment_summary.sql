SELECT market_id, snapshot_date,
    ['room_property', 'room', 'property', 'total'][grouping(room_type, property_type) + 1] AS level,
    room_type, property_type, count(*) AS listings, avg(price) AS mean_price,
    avg(occupancy_rate) AS mean_occupancy, avg(estimated_revenue) AS mean_revenue,
    avg(rating) AS mean_rating
FROM facts
GROUP BY market_id, snapshot_date, CUBE (room_type, property_type)
