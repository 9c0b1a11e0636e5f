-- The study's listing counts and mean ratings, for downloads that are already in the raw tables.
SELECT market_id, neighbourhood_cleansed, count(*) AS listings, avg(rating) AS mean_rating
FROM facts
GROUP BY ALL
