WITH sizes AS (
    SELECT market_id, snapshot_date, count(*) AS size,
        count(*) / sum(count(*)) OVER market AS share,
        row_number() OVER (market ORDER BY count(*) DESC) AS place
    FROM facts
    WHERE host_id IS NOT NULL
    GROUP BY market_id, snapshot_date, host_id
    WINDOW market AS (PARTITION BY market_id, snapshot_date)
),
differences AS (
    SELECT market_id, snapshot_date, sum(abs(a.size - b.size)) AS difference
    FROM sizes a JOIN sizes b USING (market_id, snapshot_date)
    GROUP BY ALL
)
SELECT market_id, snapshot_date, sum(size)::BIGINT AS listings, count(*) AS hosts,
    sum(if(size >= 2, share, 0)) AS multi_share, sum(if(place <= 10, share, 0)) AS top10_share,
    sum(share * share) AS hhi, max(difference) / (2 * count(*) * sum(size)) AS gini
FROM sizes JOIN differences USING (market_id, snapshot_date)
GROUP BY market_id, snapshot_date
