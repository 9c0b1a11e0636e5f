WITH revised AS (
    SELECT measure, first(reading ORDER BY record_id) AS earliest,
        last(reading ORDER BY record_id) AS latest
    FROM weather_raw UNPIVOT INCLUDE NULLS (reading FOR measure IN (
        temp_mean_c, temp_max_c, temp_min_c, daylight_duration_s, sunshine_duration_s,
        precipitation_sum_mm, rain_sum_mm, precipitation_hours, wind_max_speed_kmh,
        wind_dominant_direction_deg
    ))
    WHERE date IS NOT NULL
    GROUP BY market_id, date, measure
    HAVING count(DISTINCT record_id) > 1
)
SELECT measure, count(*) AS revised_days,
    count(*) FILTER (earliest IS DISTINCT FROM latest) AS changed_days,
    avg(latest - earliest) AS mean_change,
    avg(abs(latest - earliest)) AS mean_absolute_change,
    max(abs(latest - earliest)) AS largest_change
FROM revised
GROUP BY measure
