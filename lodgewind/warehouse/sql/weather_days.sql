-- The last delivery of each market's day.
SELECT * EXCLUDE (landed_at, date, latitude, longitude), date AS weather_date
FROM weather_raw
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id, date ORDER BY record_id DESC) = 1
