SELECT listing_id, snapshot_date, f.market_id, review_scores_rating,
    count(weather_date)::INT AS weather_days,
    (count(*) FILTER (precipitation_sum_mm > 0))::INT AS wet_days,
    avg(temp_mean_c) AS mean_temp_c, sum(precipitation_sum_mm) AS precipitation_mm,
    max(wind_max_speed_kmh) AS peak_wind_kmh
FROM facts f
LEFT JOIN weather_days w
    ON w.market_id = f.market_id AND weather_date BETWEEN last_scraped - 29 AND last_scraped
GROUP BY ALL
