WITH weather_versions AS (
    SELECT count(*) AS deliveries, count(DISTINCT measures) AS variants
    FROM (
        SELECT market_id, date, row(*COLUMNS('_(c|s|mm|hours|kmh|deg)$')) AS measures
        FROM weather_raw
        WHERE date IS NOT NULL
    )
    GROUP BY market_id, date
),
checks (check_name, violations) AS (
    SELECT 'listing_key_null', count(*) FROM staged WHERE id IS NULL
    UNION ALL
    SELECT 'listing_key_repeated', count(id) - (SELECT count(*) FROM facts) FROM staged
    UNION ALL
    SELECT 'listing_host_orphan', count(host_id) FROM staged ANTI JOIN stored_hosts USING (host_id)
    UNION ALL
    SELECT 'listing_market_orphan', count(*) FROM staged ANTI JOIN markets USING (market_id)
    UNION ALL
    SELECT 'listing_weather_orphan', count(last_scraped)
    FROM staged s ANTI JOIN weather_raw w ON w.market_id = s.market_id AND w.date = s.last_scraped
    UNION ALL
    SELECT 'weather_key_null', count(*) FROM weather_raw WHERE date IS NULL
    UNION ALL
    SELECT 'weather_key_repeated', sum(deliveries - 1) FROM weather_versions
    UNION ALL
    SELECT 'weather_key_conflict', sum(deliveries) FROM weather_versions WHERE variants > 1
    UNION ALL
    SELECT 'weather_market_orphan', count(*) FROM weather_raw ANTI JOIN markets USING (market_id)
)
SELECT check_name,
    CASE WHEN check_name LIKE 'listing%' THEN (SELECT count(*) FROM listings_raw)
         ELSE (SELECT count(*) FROM weather_raw) END AS checked,
    coalesce(violations, 0)::BIGINT AS violations
FROM checks
