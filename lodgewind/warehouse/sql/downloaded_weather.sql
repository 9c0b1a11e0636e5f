-- One row per array position of every weather response that loads.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.daily') END AS daily
    FROM weather_responses
    WHERE failure IS NULL AND http_status < 400
),
sound AS (
    SELECT *, json_extract_string(daily, '$.time[*]') AS days
    FROM parsed
    WHERE json_type(daily, '$.time') = 'ARRAY'
      AND [
          member FOR member IN json_extract(daily, '$.*')
          IF json_type(member) <> 'ARRAY' OR json_array_length(member) <> len(days)
      ] = []
      AND [
          day FOR day IN days
          IF day IS NOT NULL AND (try_cast(day AS DATE)::TEXT = day AND len(day) = 10) IS NOT TRUE
      ] = []
),
positions AS (SELECT *, unnest(range(len(days))) AS position FROM sound),
readings AS (
    SELECT *, [
        try_cast(json_extract(daily, '$.' || variable || '[' || position || ']')::TEXT AS DOUBLE)
        FOR variable IN [
            'temperature_2m_mean', 'temperature_2m_max', 'temperature_2m_min', 'daylight_duration',
            'sunshine_duration', 'precipitation_sum', 'rain_sum', 'precipitation_hours',
            'windspeed_10m_max', 'winddirection_10m_dominant'
        ]
    ] AS v
    FROM positions
)
SELECT response_id, market_id, fetched_at, position, try_cast(days[position + 1] AS DATE) AS date,
    v[1] AS temp_mean_c, v[2] AS temp_max_c, v[3] AS temp_min_c, v[4] AS daylight_duration_s,
    v[5] AS sunshine_duration_s, v[6] AS precipitation_sum_mm, v[7] AS rain_sum_mm,
    v[8] AS precipitation_hours, v[9] AS wind_max_speed_kmh, v[10] AS wind_dominant_direction_deg,
    latitude, longitude
FROM readings
