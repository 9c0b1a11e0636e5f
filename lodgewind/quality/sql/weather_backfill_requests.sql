WITH wanted AS (
    SELECT market_id, latitude, longitude,
        CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date
    FROM markets
), missing AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY market_id ORDER BY date) AS INT) AS gap
    FROM wanted ANTI JOIN weather_raw USING (market_id, date)
)
SELECT market_id, min(date) AS start_date, max(date) AS end_date, latitude, longitude,
    concat(
        'https://weather.example/v1/archive?latitude=', latitude, '&longitude=', longitude,
        '&start_date=', min(date), '&end_date=', max(date),
        '&daily=temperature_2m_mean%2Ctemperature_2m_max%2Ctemperature_2m_min',
        '%2Cdaylight_duration%2Csunshine_duration%2Cprecipitation_sum%2Crain_sum',
        '%2Cprecipitation_hours%2Cwindspeed_10m_max%2Cwinddirection_10m_dominant',
        '&timezone=GMT%2B2&temperature_unit=celsius&wind_speed_unit=kmh',
        '&precipitation_unit=mm&timeformat=iso8601'
    ) AS url,
    30 AS timeout_s
FROM missing
GROUP BY market_id, latitude, longitude, gap
