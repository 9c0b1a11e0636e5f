SELECT * EXCLUDE (fetched_at, position) FROM downloaded_weather
