-- Nine rows per fact: each linear weather measure of its scrape day as x, null if unknown.
SELECT f.*,
    unnest([
        'temp_mean_c', 'temp_max_c', 'temp_min_c', 'daylight_duration_s', 'sunshine_duration_s',
        'precipitation_sum_mm', 'rain_sum_mm', 'precipitation_hours', 'wind_max_speed_kmh'
    ]) AS measure,
    unnest([
        temp_mean_c, temp_max_c, temp_min_c, daylight_duration_s, sunshine_duration_s,
        precipitation_sum_mm, rain_sum_mm, precipitation_hours, wind_max_speed_kmh
    ]) AS x
FROM facts f
LEFT JOIN weather_days w ON w.market_id = f.market_id AND w.weather_date = f.last_scraped
