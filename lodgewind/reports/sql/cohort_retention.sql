WITH entries AS (
    SELECT market_id, listing_id, min(snapshot_date) AS cohort FROM facts GROUP BY ALL
)
SELECT market_id, cohort, snapshot_date, count(record_id) AS listings, avg(rating) AS mean_rating,
    count(record_id) / count(*) AS retention
FROM entries
JOIN (SELECT DISTINCT market_id, snapshot_date FROM facts) USING (market_id)
LEFT JOIN facts USING (market_id, listing_id, snapshot_date)
WHERE snapshot_date >= cohort
GROUP BY market_id, cohort, snapshot_date
