WITH kinds AS (
    SELECT *, if(precipitation_sum_mm > 0, 'wet', 'dry') AS kind
    FROM weather_days
    WHERE precipitation_sum_mm >= 0
),
starts AS (
    SELECT * FROM kinds a
    ANTI JOIN kinds b
        ON b.market_id = a.market_id AND b.kind = a.kind AND b.weather_date = a.weather_date - 1
)
SELECT k.market_id, s.weather_date AS start_date, max(k.weather_date) AS end_date, k.kind,
    count(*)::INT AS days, sum(k.precipitation_sum_mm) AS precipitation_mm,
    avg(k.temp_mean_c) AS mean_temp_c
FROM kinds k
ASOF JOIN starts s ON s.market_id = k.market_id AND k.weather_date >= s.weather_date
GROUP BY k.market_id, s.weather_date, k.kind
HAVING count(*) >= 3
