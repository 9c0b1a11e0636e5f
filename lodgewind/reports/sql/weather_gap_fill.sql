WITH observed AS (SELECT * FROM weather_days WHERE temp_mean_c IS NOT NULL),
calendar AS (
    SELECT market_id,
        unnest(generate_series(min(weather_date), max(weather_date), INTERVAL 1 DAY))::DATE AS day
    FROM observed
    GROUP BY market_id
)
SELECT c.market_id, day AS weather_date,
    CASE WHEN a.weather_date = day THEN a.temp_mean_c ELSE round(
        a.temp_mean_c
        + (b.temp_mean_c - a.temp_mean_c) * (day - a.weather_date)
        / (b.weather_date - a.weather_date), 6
    ) END AS temp_mean_c,
    a.weather_date < day AS filled,
    greatest(b.weather_date - a.weather_date - 1, 0)::INT AS gap_days
FROM calendar c
ASOF JOIN observed a ON a.market_id = c.market_id AND day >= a.weather_date
ASOF JOIN observed b ON b.market_id = c.market_id AND day <= b.weather_date
