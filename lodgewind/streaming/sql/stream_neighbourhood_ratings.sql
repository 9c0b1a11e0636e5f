SELECT market_id, snapshot_date, neighbourhood_cleansed, count(*) AS listings,
    count(rating) AS rated, avg(rating) AS mean_rating
FROM facts
GROUP BY ALL
