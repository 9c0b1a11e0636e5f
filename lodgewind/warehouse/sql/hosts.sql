-- Each host's details from the row on which they were last seen.
SELECT host_id, host_name, host_since, host_location, host_response_time, host_response_rate,
    host_acceptance_rate, host_is_superhost, host_listings_count
FROM staged
WHERE host_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY host_id ORDER BY last_scraped DESC NULLS LAST, snapshot_date DESC, record_id DESC
) = 1
