-- The last delivery of each listing in each snapshot.
SELECT *, id AS listing_id, review_scores_rating AS rating,
    estimated_occupancy_l365d / 365 AS occupancy_rate,
    estimated_revenue_l365d AS estimated_revenue
FROM staged
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY record_id DESC) = 1
