WITH versions AS (
    SELECT * FROM listings_raw
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY record_id DESC) = 1
),
cells AS (
    SELECT id AS listing_id, snapshot_date,
        unnest([
            'host_id', 'name', 'neighbourhood_cleansed', 'property_type', 'room_type',
            'accommodates', 'beds', 'price', 'minimum_nights', 'instant_bookable'
        ]) AS attribute,
        unnest([
            host_id::TEXT, name, neighbourhood_cleansed, property_type, room_type,
            accommodates::TEXT, beds::TEXT, price, minimum_nights::TEXT, instant_bookable
        ]) AS new_value
    FROM versions
)
SELECT listing_id, snapshot_date, attribute, lag(snapshot_date) OVER in_time AS previous_snapshot,
    lag(new_value) OVER in_time AS old_value, new_value
FROM cells
WINDOW in_time AS (PARTITION BY listing_id, attribute ORDER BY snapshot_date)
QUALIFY previous_snapshot IS NOT NULL AND old_value IS DISTINCT FROM new_value
