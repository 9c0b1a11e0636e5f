WITH points AS (
    SELECT market_id, radians(latitude) AS phi, radians(longitude) AS lam
    FROM markets SEMI JOIN weather_days USING (market_id)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
closest AS (
    SELECT listing_id, b.market_id AS point_market_id,
        2 * 6371000 * asin(least(1, sqrt(
            sin((a.phi - b.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ** 2
        ))) AS distance_m
    FROM located a JOIN points b ON b.phi BETWEEN a.phi - 0.04 AND a.phi + 0.04
    WHERE distance_m <= 200000
    QUALIFY row_number() OVER (
        PARTITION BY listing_id ORDER BY round(distance_m, 3), b.market_id
    ) = 1
)
SELECT listing_id, market_id, point_market_id, distance_m
FROM located LEFT JOIN closest USING (listing_id)
