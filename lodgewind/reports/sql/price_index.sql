WITH snapshots AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY market_id ORDER BY snapshot_date) AS previous
    FROM (SELECT DISTINCT market_id, snapshot_date FROM facts)
),
links AS (
    SELECT s.market_id, s.snapshot_date, count(a.price) AS matched,
        geomean(b.price::DOUBLE / a.price::DOUBLE) AS link
    FROM snapshots s
    LEFT JOIN facts b
        ON b.market_id = s.market_id AND b.snapshot_date = s.snapshot_date AND b.price > 0
    LEFT JOIN facts a
        ON a.market_id = s.market_id AND a.snapshot_date = s.previous AND a.price > 0
        AND a.listing_id = b.listing_id
    GROUP BY ALL
)
SELECT *,
    100 * product(coalesce(link, 1)) OVER (PARTITION BY market_id ORDER BY snapshot_date)
    AS price_index
FROM links
