SELECT market_id, snapshot_date, neighbourhood_cleansed, count(*) AS listings,
    count(DISTINCT host_id) AS hosts,
    count(*) / sum(count(*)) OVER (PARTITION BY market_id, snapshot_date) AS listing_share
FROM facts
GROUP BY market_id, snapshot_date, neighbourhood_cleansed
