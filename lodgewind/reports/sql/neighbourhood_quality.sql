SELECT market_id, snapshot_date, neighbourhood_cleansed, count(*) AS listings,
    count(rating) AS rated, avg(COLUMNS('^review_scores_(.*)')) AS "mean_\1",
    median(rating) AS median_rating, avg(host_is_superhost::INT) AS superhost_share
FROM facts
GROUP BY market_id, snapshot_date, neighbourhood_cleansed
