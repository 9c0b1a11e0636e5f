SELECT listing_id, snapshot_date, f.market_id, last_scraped, review_scores_rating,
    w.record_id AS weather_record_id, temp_mean_c, precipitation_sum_mm
FROM facts f
LEFT JOIN weather_days w ON w.market_id = f.market_id AND w.weather_date = f.last_scraped
