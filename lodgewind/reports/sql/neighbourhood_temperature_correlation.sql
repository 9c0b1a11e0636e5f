WITH grouped AS (
    SELECT market_id, neighbourhood_cleansed, count(x + rating) AS pairs,
        count(DISTINCT last_scraped) FILTER (x + rating IS NOT NULL) AS dates,
        CASE WHEN count(DISTINCT x) FILTER (rating IS NOT NULL) > 1
              AND count(DISTINCT rating) FILTER (x IS NOT NULL) > 1 THEN corr(x, rating) END AS r
    FROM scrape_weather
    WHERE measure = 'temp_mean_c'
    GROUP BY market_id, neighbourhood_cleansed
)
SELECT * REPLACE (if(abs(r) <= 1e-9, 0, r) AS r) FROM grouped
