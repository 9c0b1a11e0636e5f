WITH months AS (
    SELECT market_id, year(weather_date)::INT AS year, month(weather_date)::INT AS month,
        count(*) AS days, count(*) FILTER (precipitation_sum_mm > 0) AS wet_days,
        avg(temp_mean_c) AS mean_temp_c, max(temp_max_c) AS max_temp_c,
        min(temp_min_c) AS min_temp_c, sum(precipitation_sum_mm) AS precipitation_mm,
        sum(rain_sum_mm) AS rain_mm, sum(sunshine_duration_s) / 3600 AS sunshine_hours,
        sum(daylight_duration_s) / 3600 AS daylight_hours, max(wind_max_speed_kmh) AS peak_wind_kmh,
        avg(sin(radians(wind_dominant_direction_deg))) AS east,
        avg(cos(radians(wind_dominant_direction_deg))) AS north
    FROM weather_days
    GROUP BY ALL
)
SELECT * EXCLUDE (east, north),
    CASE WHEN sqrt(east * east + north * north) >= 1e-9
         THEN (round(degrees(atan2(east, north)), 6) + 360) % 360 END AS wind_direction_deg
FROM months
