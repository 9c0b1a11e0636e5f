-- Every raw listing row, with its dates, price, rates and flags typed.
SELECT * EXCLUDE (landed_at) REPLACE (
    CASE WHEN regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND last_scraped >= '0001' THEN try_cast(last_scraped AS DATE) END AS last_scraped,
    CASE WHEN regexp_full_match(host_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND host_since >= '0001' THEN try_cast(host_since AS DATE) END AS host_since,
    CASE WHEN regexp_full_match(translate(price, '$,', ''), '[0-9]{1,10}([.][0-9]{1,2})?')
         THEN try_cast(translate(price, '$,', '') AS DECIMAL(12, 2)) END AS price,
    CASE WHEN regexp_full_match(host_response_rate, '[0-9]{1,10}([.][0-9]{1,2})?%')
          AND try_cast(rtrim(host_response_rate, '%') AS DECIMAL(12, 2)) <= 100
         THEN try_cast(rtrim(host_response_rate, '%') AS DECIMAL(5, 2)) END AS host_response_rate,
    CASE WHEN regexp_full_match(host_acceptance_rate, '[0-9]{1,10}([.][0-9]{1,2})?%')
          AND try_cast(rtrim(host_acceptance_rate, '%') AS DECIMAL(12, 2)) <= 100
         THEN try_cast(rtrim(host_acceptance_rate, '%') AS DECIMAL(5, 2))
         END AS host_acceptance_rate,
    CASE host_is_superhost WHEN 't' THEN true WHEN 'f' THEN false END AS host_is_superhost,
    CASE has_availability WHEN 't' THEN true WHEN 'f' THEN false END AS has_availability,
    CASE instant_bookable WHEN 't' THEN true WHEN 'f' THEN false END AS instant_bookable
)
FROM listings_raw
