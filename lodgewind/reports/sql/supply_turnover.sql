WITH snapshots AS (
    SELECT market_id, snapshot_date, list(listing_id) AS now FROM facts GROUP BY ALL
),
compared AS (
    SELECT *, lag(snapshot_date) OVER in_time AS previous_snapshot,
        coalesce(lag(now) OVER in_time, []) AS previous,
        coalesce(flatten(
            list(now) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ), []) AS ever
    FROM snapshots
    WINDOW in_time AS (PARTITION BY market_id ORDER BY snapshot_date)
)
SELECT market_id, snapshot_date, previous_snapshot, len(now) AS listings,
    len([id FOR id IN now IF NOT list_contains(ever, id)]) AS added,
    len([id FOR id IN now IF list_contains(ever, id) AND NOT list_contains(previous, id)])
    AS returned,
    len([id FOR id IN now IF list_contains(previous, id)]) AS retained,
    len([id FOR id IN previous IF NOT list_contains(now, id)]) AS removed
FROM compared
