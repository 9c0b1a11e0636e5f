WITH checked AS (
    SELECT r.record_id,
        unnest([
            CASE WHEN r.id IS NULL OR r.host_id IS NULL OR r.last_scraped IS NULL
                 THEN 'missing_key' END,
            CASE WHEN r.last_scraped NOT IN ('', 'N/A') AND s.last_scraped IS NULL
                   OR r.host_since NOT IN ('', 'N/A') AND s.host_since IS NULL THEN 'bad_date' END,
            CASE WHEN r.price NOT IN ('', 'N/A') AND s.price IS NULL THEN 'bad_price' END,
            CASE WHEN r.host_response_rate NOT IN ('', 'N/A') AND s.host_response_rate IS NULL
                   OR r.host_acceptance_rate NOT IN ('', 'N/A') AND s.host_acceptance_rate IS NULL
                 THEN 'bad_rate' END,
            CASE WHEN r.host_is_superhost NOT IN ('', 'N/A', 't', 'f')
                   OR r.has_availability NOT IN ('', 'N/A', 't', 'f')
                   OR r.instant_bookable NOT IN ('', 'N/A', 't', 'f') THEN 'bad_flag' END,
            CASE WHEN abs(r.latitude) > 90 OR abs(r.longitude) > 180
                   OR r.latitude = 0 AND r.longitude = 0 THEN 'bad_position' END,
            CASE WHEN r.minimum_nights > r.maximum_nights THEN 'bad_nights' END,
            CASE WHEN r.availability_365 NOT BETWEEN 0 AND 365
                   OR r.estimated_occupancy_l365d NOT BETWEEN 0 AND 365 THEN 'bad_days' END,
            CASE WHEN r.number_of_reviews_ltm > r.number_of_reviews THEN 'bad_reviews' END,
            CASE WHEN s.least_score < 0 OR s.greatest_score > 5 THEN 'bad_score' END
        ]) AS rule,
        r.id AS listing_id, r.market_id, r.snapshot_date
    FROM (SELECT DISTINCT * FROM listings_raw) r
    JOIN (
        SELECT DISTINCT *, least(*COLUMNS('^review_scores_')) AS least_score,
            greatest(*COLUMNS('^review_scores_')) AS greatest_score
        FROM staged
    ) s USING (record_id)
)
SELECT * FROM checked WHERE rule IS NOT NULL
