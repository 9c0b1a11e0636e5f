SELECT listing_id, snapshot_date, market_id, host_id, room_type, last_scraped, price,
    occupancy_rate, estimated_revenue, review_scores_rating
FROM newest
