WITH checked AS (
    SELECT record_id,
        unnest([
            CASE WHEN date IS NULL THEN 'missing_date' END,
            CASE WHEN any_measure IS NULL THEN 'no_measures' END,
            CASE WHEN temp_min_c > least(temp_mean_c, temp_max_c) OR temp_mean_c > temp_max_c
                 THEN 'bad_temperature' END,
            CASE WHEN sunshine_duration_s NOT BETWEEN 0 AND daylight_duration_s
                 THEN 'bad_sunshine' END,
            CASE WHEN least(precipitation_sum_mm, rain_sum_mm) < 0
                   OR rain_sum_mm > precipitation_sum_mm THEN 'bad_precipitation' END,
            CASE WHEN precipitation_hours NOT BETWEEN 0 AND 24 THEN 'bad_hours' END,
            CASE WHEN wind_max_speed_kmh < 0 OR wind_dominant_direction_deg NOT BETWEEN 0 AND 360
                 THEN 'bad_wind' END
        ]) AS rule,
        market_id, date
    FROM (SELECT *, coalesce(*COLUMNS('_(c|s|mm|hours|kmh|deg)$')) AS any_measure FROM weather_raw)
)
SELECT DISTINCT * FROM checked WHERE rule IS NOT NULL
