WITH peered AS (
    SELECT listing_id, snapshot_date, market_id, room_type, price,
        quantile_disc(price, 0.5) OVER alike AS median_price, count(*) OVER alike AS peers
    FROM facts
    WHERE price IS NOT NULL
    WINDOW alike AS (PARTITION BY market_id, snapshot_date, room_type)
)
SELECT *, if(price > median_price, 'high', 'low') AS side
FROM peered
WHERE peers >= 20 AND (price > 4 * median_price OR 4 * price < median_price)
