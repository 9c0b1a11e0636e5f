WITH pairs AS (
    SELECT a.listing_id, b.listing_id AS comparable_id,
        2 * 6371000 * asin(least(1, sqrt(
            sin((a.phi - b.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ** 2
        ))) AS distance_m,
        b.price AS comparable_price, b.rating AS comparable_rating
    FROM located a JOIN located b USING (market_id, room_type, accommodates)
    WHERE a.listing_id <> b.listing_id
)
SELECT listing_id,
    (row_number() OVER (PARTITION BY listing_id ORDER BY round(distance_m, 3), comparable_id))::INT
    AS rank,
    * EXCLUDE (listing_id)
FROM pairs
WHERE distance_m <= 1000
QUALIFY rank <= 5
