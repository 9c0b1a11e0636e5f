WITH wide AS (
    SELECT market_id, snapshot_date, count(*) AS listings,
        count(COLUMNS(* EXCLUDE (
            record_id, market_id, snapshot_date, listing_id, rating, occupancy_rate,
            estimated_revenue
        )))
    FROM facts
    GROUP BY market_id, snapshot_date
), shares AS (
    UNPIVOT wide ON COLUMNS(* EXCLUDE (market_id, snapshot_date, listings))
    INTO NAME column_name VALUE filled
)
SELECT market_id, snapshot_date, column_name,
    lag(snapshot_date) OVER in_time AS previous_snapshot,
    lag(listings) OVER in_time AS previous_listings, listings,
    lag(filled / listings) OVER in_time AS previous_share, filled / listings AS filled_share,
    listings >= 20 AND lag(listings, 1, 0) OVER in_time >= 20
        AND round(previous_share - filled_share, 9) >= 0.15 AS dropped
FROM shares
WINDOW in_time AS (PARTITION BY market_id, column_name ORDER BY snapshot_date)
