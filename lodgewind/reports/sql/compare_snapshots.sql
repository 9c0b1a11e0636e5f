SELECT listing_id, coalesce(b.market_id, a.market_id) AS market_id,
    CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'retained' END
    AS status,
    a.price AS price_before, b.price AS price_after, b.price - a.price AS price_change,
    a.rating AS rating_before, b.rating AS rating_after, b.rating - a.rating AS rating_change
FROM (FROM facts WHERE snapshot_date = DATE '2025-06-25') a
FULL JOIN (FROM facts WHERE snapshot_date = DATE '2025-09-28') b USING (listing_id)
