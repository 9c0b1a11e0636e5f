WITH priced AS (SELECT * FROM facts WHERE price > 0)
SELECT b.listing_id, b.snapshot_date, a.snapshot_date AS previous_snapshot,
    a.price AS previous_price, b.price, b.price::DOUBLE / a.price::DOUBLE - 1 AS change_ratio
FROM priced b
ASOF JOIN priced a ON a.listing_id = b.listing_id AND b.snapshot_date > a.snapshot_date
WHERE 5 * abs(b.price - a.price) >= a.price
