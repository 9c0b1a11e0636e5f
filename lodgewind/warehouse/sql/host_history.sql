WITH states AS (
    SELECT host_id, snapshot_date,
        struct_pack(
            host_name, host_since, host_location, host_response_time, host_response_rate,
            host_acceptance_rate, host_is_superhost, host_listings_count
        ) AS state
    FROM staged
    WHERE host_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY host_id, snapshot_date ORDER BY last_scraped DESC NULLS LAST, record_id DESC
    ) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY host_id ORDER BY snapshot_date)
)
SELECT host_id, (row_number() OVER in_time)::INT AS version, snapshot_date AS valid_from,
    lead(snapshot_date) OVER in_time AS valid_to, state.*
FROM changes
WINDOW in_time AS (PARTITION BY host_id ORDER BY snapshot_date)
