WITH RECURSIVE neighbours AS (
    SELECT a.listing_id AS source, b.listing_id AS target
    FROM located a JOIN located b USING (market_id)
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        sin((a.phi - b.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ** 2
    ))) <= 100
),
cores AS (SELECT source FROM neighbours GROUP BY source HAVING count(*) >= 5),
from_cores AS (SELECT * FROM neighbours SEMI JOIN cores USING (source)),
reached (core_id, listing_id) AS (
    SELECT source, source FROM cores
    UNION
    SELECT core_id, target FROM reached JOIN from_cores ON source = listing_id
)
SELECT listing_id, market_id,
    CASE WHEN listing_id IN (FROM cores) THEN 'core'
         WHEN count(core_id) > 0 THEN 'border'
         ELSE 'noise' END AS role,
    min(core_id) AS hotspot_id
FROM located LEFT JOIN reached USING (listing_id)
GROUP BY listing_id, market_id
