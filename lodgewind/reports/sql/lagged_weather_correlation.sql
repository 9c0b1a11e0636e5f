WITH readings AS (
    SELECT market_id, weather_date, measure, x
    FROM (FROM weather_days UNION ALL BY NAME SELECT NULL AS market_id) UNPIVOT INCLUDE NULLS (
        x FOR measure IN (
            temp_mean_c, temp_max_c, temp_min_c, daylight_duration_s, sunshine_duration_s,
            precipitation_sum_mm, rain_sum_mm, precipitation_hours, wind_max_speed_kmh
        )
    )
), links AS (
    SELECT measure, last_scraped - weather_date AS lag_days, count(*) AS pairs,
        count(DISTINCT (market_id, weather_date)) AS days,
        CASE WHEN min(x) < max(x) AND min(rating) < max(rating) THEN corr(x, rating) END AS r
    FROM facts JOIN readings USING (market_id)
    WHERE rating IS NOT NULL AND x IS NOT NULL
    GROUP BY measure, lag_days
)
SELECT measure, lag_days, coalesce(pairs, 0) AS pairs, coalesce(days, 0) AS weather_days, r
FROM (SELECT DISTINCT measure, unnest([0, 1, 3, 7, 14, 21]) AS lag_days FROM readings)
LEFT JOIN links USING (measure, lag_days)
