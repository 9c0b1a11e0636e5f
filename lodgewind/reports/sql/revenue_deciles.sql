WITH placed AS (
    SELECT *,
        1 + 10 * (row_number() OVER (snapshot ORDER BY estimated_revenue, listing_id) - 1)
        // count(*) OVER snapshot AS decile
    FROM facts
    WHERE estimated_revenue IS NOT NULL
    WINDOW snapshot AS (PARTITION BY snapshot_date)
)
SELECT snapshot_date, decile::INT AS decile, count(*) AS listings,
    min(estimated_revenue) AS min_revenue, max(estimated_revenue) AS max_revenue,
    sum(estimated_revenue)::DECIMAL(24, 2) AS revenue,
    (sum(sum(estimated_revenue)) OVER (PARTITION BY snapshot_date ORDER BY decile))::DOUBLE
    / nullif(sum(sum(estimated_revenue)) OVER (PARTITION BY snapshot_date), 0)::DOUBLE
    AS cumulative_share,
    avg(rating) AS mean_rating
FROM placed
GROUP BY snapshot_date, decile
