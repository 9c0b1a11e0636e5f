WITH RECURSIVE links AS (
    SELECT a.listing_id AS source, b.listing_id AS target
    FROM located a JOIN located b USING (host_id, property_type, accommodates)
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        sin((a.phi - b.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ** 2
    ))) <= 30
),
reached (listing_id, other) AS (
    SELECT listing_id, listing_id FROM newest
    UNION
    SELECT listing_id, target FROM reached JOIN links ON source = other
)
SELECT listing_id, min(other) AS home_id, count(*) AS home_size FROM reached GROUP BY listing_id
