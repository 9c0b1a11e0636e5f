WITH scored AS (
    SELECT market_id, neighbourhood_cleansed AS area, listing_id, score, x
    FROM (FROM facts UNION ALL BY NAME SELECT NULL AS market_id) UNPIVOT INCLUDE NULLS (
        x FOR score IN (
            review_scores_rating, review_scores_accuracy, review_scores_cleanliness,
            review_scores_checkin, review_scores_communication, review_scores_location,
            review_scores_value
        )
    )
), means AS (
    SELECT score, x,
        avg(x) OVER (PARTITION BY score) AS overall,
        avg(x) OVER (PARTITION BY score, market_id) AS market,
        avg(x) OVER (PARTITION BY score, market_id, area) AS neighbourhood,
        avg(x) OVER (PARTITION BY score, market_id, area, listing_id) AS listing
    FROM scored
    WHERE x IS NOT NULL OR listing_id IS NULL
)
SELECT score, count(x) AS observations, if(min(x) = max(x), 0, var_pop(x)) AS variance,
    avg((market - overall) ** 2) / nullif(variance, 0) AS market_share,
    avg((neighbourhood - market) ** 2) / nullif(variance, 0) AS neighbourhood_share,
    avg((listing - neighbourhood) ** 2) / nullif(variance, 0) AS listing_share,
    avg((x - listing) ** 2) / nullif(variance, 0) AS time_share
FROM means
GROUP BY score
