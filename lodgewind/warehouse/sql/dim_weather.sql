SELECT md5(strlen(market_id::TEXT) || ':' || market_id || '10:' || weather_date) AS weather_id,
    market_id, weather_date, * EXCLUDE (record_id, market_id, weather_date)
FROM weather_days
