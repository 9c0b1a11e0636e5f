SELECT listing_id, record_id, market_id, snapshot_date, last_scraped, host_id, price,
    availability_365, review_scores_rating
FROM newest
