WITH arrivals AS (
    SELECT market_id, time_bucket(INTERVAL 6 HOUR, landed_at) AS period_start,
        landed_at::DATE - last_scraped AS delay
    FROM (SELECT DISTINCT record_id, market_id, last_scraped FROM staged)
    JOIN (SELECT DISTINCT record_id, landed_at FROM listings_raw) USING (record_id)
)
SELECT market_id, period_start, count(*) AS records, count(*) - count(delay) AS undated,
    count(*) FILTER (delay > 7) AS late, max(delay)::INT AS max_delay_days
FROM arrivals
GROUP BY market_id, period_start
