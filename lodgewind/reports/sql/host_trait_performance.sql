WITH traits AS (
    SELECT snapshot_date, host_id, rating, price, occupancy_rate,
        unnest(['superhost', 'response_time', 'joined']) AS trait,
        unnest([h.host_is_superhost::TEXT, h.host_response_time, year(h.host_since)::TEXT])
        AS trait_value
    FROM facts LEFT JOIN hosts h USING (host_id)
)
SELECT snapshot_date, trait, trait_value, count(*) AS listings, count(DISTINCT host_id) AS hosts,
    avg(rating) AS mean_rating, avg(price) AS mean_price, avg(occupancy_rate) AS mean_occupancy
FROM traits
GROUP BY ALL
