WITH readings AS (
    FROM weather_days
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('_(c|s|mm|hours|kmh)$')))
)
SELECT market_id, measure,
    count(value) FILTER (month(weather_date) = 6) AS june_days,
    count(value) FILTER (month(weather_date) = 9) AS september_days,
    avg(value) FILTER (month(weather_date) = 6) AS june_mean,
    avg(value) FILTER (month(weather_date) = 9) AS september_mean,
    round(september_mean - june_mean, 6) AS change
FROM readings
WHERE year(weather_date) = 2025 AND month(weather_date) IN (6, 9)
GROUP BY market_id, measure
