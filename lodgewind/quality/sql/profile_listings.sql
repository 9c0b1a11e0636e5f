WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (record_id, market_id, snapshot_date))::TEXT FROM staged)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
),
numbers AS (
    SELECT *,
        CASE WHEN column_name LIKE 'review_scores_%' OR column_name IN (
            'host_response_rate', 'host_acceptance_rate', 'host_listings_count', 'latitude',
            'longitude', 'accommodates', 'bedrooms', 'beds', 'price', 'minimum_nights',
            'maximum_nights', 'availability_365', 'number_of_reviews', 'number_of_reviews_ltm',
            'estimated_occupancy_l365d', 'estimated_revenue_l365d', 'reviews_per_month'
        ) THEN try_cast(text AS DOUBLE) END AS number
    FROM cells
)
SELECT column_name, count(*) - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
    min(number) AS min_value, quantile_cont(number, 0.25) AS q1,
    quantile_cont(number, 0.5) AS median, quantile_cont(number, 0.75) AS q3,
    max(number) AS max_value, avg(number) AS mean
FROM numbers
GROUP BY column_name
