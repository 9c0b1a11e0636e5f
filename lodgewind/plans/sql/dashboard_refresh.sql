WITH supply AS (
    SELECT market_id, snapshot_date, count(*) AS listings, count(DISTINCT host_id) AS hosts,
        count(DISTINCT neighbourhood_cleansed) AS neighbourhoods,
        median(price::DOUBLE) AS median_price, avg(rating) AS mean_rating,
        avg(occupancy_rate) AS mean_occupancy, sum(estimated_revenue)::DECIMAL(24, 2) AS revenue
    FROM facts
    GROUP BY ALL
),
months AS (
    SELECT market_id, last_day(weather_date) AS month_end, avg(temp_mean_c) AS month_temp_c,
        sum(precipitation_sum_mm) AS month_precipitation_mm
    FROM weather_days
    GROUP BY ALL
)
SELECT s.market_id, snapshot_date, market_name, s.* EXCLUDE (market_id, snapshot_date),
    month_temp_c, month_precipitation_mm
FROM supply s
LEFT JOIN markets k ON k.market_id = s.market_id
LEFT JOIN months m ON m.market_id = s.market_id AND m.month_end = last_day(snapshot_date)
