WITH scored AS (
    SELECT *,
        (number_of_reviews * rating + 10 * avg(rating) OVER (PARTITION BY market_id, snapshot_date))
        / (number_of_reviews::BIGINT + 10) AS weighted_rating
    FROM facts
    WHERE rating IS NOT NULL AND number_of_reviews > 0
)
SELECT market_id, snapshot_date, neighbourhood_cleansed,
    (row_number() OVER (
        PARTITION BY market_id, snapshot_date, neighbourhood_cleansed
        ORDER BY round(weighted_rating, 9) DESC, listing_id
    ))::INT AS rank,
    listing_id, number_of_reviews, review_scores_rating, weighted_rating
FROM scored
WHERE neighbourhood_cleansed IS NOT NULL
QUALIFY rank <= 3
