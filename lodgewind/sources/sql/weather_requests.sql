SELECT market_id,
    'https://weather.example/v1/archive?latitude=' || latitude || '&longitude=' || longitude
    || '&start_date=' || start_date || '&end_date=' || end_date
    || '&daily=temperature_2m_mean%2Ctemperature_2m_max%2Ctemperature_2m_min'
    || '%2Cdaylight_duration%2Csunshine_duration%2Cprecipitation_sum%2Crain_sum'
    || '%2Cprecipitation_hours%2Cwindspeed_10m_max%2Cwinddirection_10m_dominant'
    || '&timezone=GMT%2B2&temperature_unit=celsius&wind_speed_unit=kmh'
    || '&precipitation_unit=mm&timeformat=iso8601' AS url,
    30 AS timeout_s
FROM markets
