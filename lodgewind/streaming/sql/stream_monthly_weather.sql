WITH versions AS (
    SELECT market_id, date AS weather_date, count(DISTINCT record_id) AS records
    FROM weather_raw
    GROUP BY ALL
)
SELECT market_id, date_trunc('month', weather_date)::DATE AS month_start, count(*) AS days,
    count(*) FILTER (records > 1) AS revised_days,
    count(*) FILTER (precipitation_sum_mm > 0) AS wet_days, avg(temp_mean_c) AS mean_temp_c,
    max(temp_max_c) AS max_temp_c, sum(precipitation_sum_mm) AS precipitation_mm
FROM weather_days JOIN versions USING (market_id, weather_date)
GROUP BY ALL
