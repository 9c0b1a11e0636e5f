SELECT host_id, snapshot_date, count(*) AS listings, count(DISTINCT market_id) AS markets,
    count(*) FILTER (room_type = 'Entire home/apt') AS entire_homes,
    sum(estimated_revenue)::DECIMAL(24, 2) AS revenue, median(price::DOUBLE) AS median_price,
    sum(rating * number_of_reviews) FILTER (number_of_reviews > 0)
    / sum(number_of_reviews) FILTER (number_of_reviews > 0 AND rating IS NOT NULL)
    AS weighted_rating
FROM facts
WHERE host_id IS NOT NULL
GROUP BY host_id, snapshot_date
