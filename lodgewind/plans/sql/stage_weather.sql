SELECT * EXCLUDE (landed_at) FROM weather_raw
