SELECT market_id, snapshot_date,
    (row_number() OVER (
        PARTITION BY market_id, snapshot_date
        ORDER BY round(avg(rating), 6) DESC, neighbourhood_cleansed
    ))::INT AS rank,
    neighbourhood_cleansed, count(rating) AS rated, avg(rating) AS mean_rating
FROM facts
WHERE neighbourhood_cleansed IS NOT NULL
GROUP BY market_id, snapshot_date, neighbourhood_cleansed
HAVING count(rating) >= 10
QUALIFY rank <= 5
