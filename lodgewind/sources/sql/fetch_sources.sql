WITH requests AS (
    SELECT 'listings' AS kind, file_id AS source_id, 120 AS timeout_s, failure, http_status, body
    FROM listing_files
    UNION ALL
    SELECT 'weather', response_id, 30, failure, http_status, encode(body) FROM weather_responses
)
SELECT kind, source_id, timeout_s,
    CASE WHEN failure IN ('timeout', 'connection') THEN failure
         WHEN failure IS NULL AND http_status < 400 AND body IS NOT NULL THEN 'ok'
         ELSE 'error' END AS status,
    CASE WHEN status = 'ok' THEN octet_length(body) END AS byte_count,
    CASE WHEN status = 'ok' THEN sha256(body) END AS sha256
FROM requests
