SELECT listing_id, snapshot_date, f.market_id, last_scraped, weather_date,
    (last_scraped - weather_date)::INT AS age_days, temp_mean_c, precipitation_sum_mm
FROM facts f
LEFT JOIN weather_days w
    ON w.market_id = f.market_id AND weather_date BETWEEN last_scraped - 7 AND last_scraped
QUALIFY row_number() OVER (PARTITION BY listing_id, snapshot_date ORDER BY weather_date DESC) = 1
