WITH edges (measure, low, middle, high) AS (
    VALUES ('temp_mean_c', 10::DOUBLE, 15, 20), ('precipitation_sum_mm', 0.1, 5, 20),
        ('wind_max_speed_kmh', 15, 25, 35)
)
SELECT market_id, measure,
    coalesce((x >= low)::INT + (x >= middle)::INT + (x >= high)::INT, -1) AS band,
    count(*) AS listings, count(rating) AS rated, avg(rating) AS mean_rating
FROM scrape_weather JOIN edges USING (measure)
GROUP BY ALL
