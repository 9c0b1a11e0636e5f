WITH dates AS (SELECT last_scraped AS day FROM staged UNION ALL SELECT date FROM weather_raw),
kinds AS (
    SELECT record_id,
        (property_type, room_type, accommodates, bathrooms_text, bedrooms, beds) AS property,
        (neighbourhood_cleansed, neighbourhood_group_cleansed, latitude, longitude) AS place,
        record_id IN (SELECT record_id FROM facts) AS is_fact
    FROM staged
)
SELECT 'fact_listings' AS table_name, count(*) AS row_count, NULL::BIGINT AS used_rows,
    NULL::BIGINT AS linked_facts
FROM facts
UNION ALL
SELECT 'dim_host', (SELECT count(*) FROM hosts), count(DISTINCT host_id), count(host_id) FROM facts
UNION ALL
SELECT 'dim_property', count(DISTINCT property), count(DISTINCT property) FILTER (is_fact),
    (SELECT count(*) FROM facts)
FROM kinds
UNION ALL
SELECT 'dim_location', count(DISTINCT place), count(DISTINCT place) FILTER (is_fact),
    (SELECT count(*) FROM facts)
FROM kinds
UNION ALL
SELECT 'dim_date', (SELECT coalesce(max(day) - min(day) + 1, 0) FROM dates),
    count(DISTINCT last_scraped), count(last_scraped)
FROM facts
UNION ALL
SELECT 'dim_weather', (SELECT count(*) FROM weather_days), count(DISTINCT w.record_id), count(*)
FROM facts f
JOIN weather_days w ON w.market_id = f.market_id AND w.weather_date = f.last_scraped
