WITH gains AS (
    SELECT b.listing_id, b.snapshot_date, b.market_id, a.last_scraped AS since, b.last_scraped,
        b.number_of_reviews::BIGINT - a.number_of_reviews AS new_reviews,
        (b.rating * b.number_of_reviews - a.rating * a.number_of_reviews) / new_reviews AS implied
    FROM facts b
    ASOF JOIN facts a ON a.listing_id = b.listing_id AND b.snapshot_date > a.snapshot_date
    WHERE b.number_of_reviews > a.number_of_reviews AND b.last_scraped > a.last_scraped
      AND a.rating + b.rating IS NOT NULL
)
SELECT listing_id, snapshot_date, g.market_id, new_reviews,
    if(abs(implied) <= 1e-9, 0, implied) AS implied_rating,
    count(weather_date)::INT AS weather_days,
    (count(*) FILTER (precipitation_sum_mm > 0))::INT AS wet_days, avg(temp_mean_c) AS mean_temp_c
FROM gains g
LEFT JOIN weather_days w
    ON w.market_id = g.market_id AND weather_date > since AND weather_date <= last_scraped
GROUP BY ALL
