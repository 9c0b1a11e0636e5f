WITH stored AS (
    SELECT market_id, weather_date,
        struct_pack(*COLUMNS('_(c|s|mm|hours|kmh|deg)$')) AS measures
    FROM weather_days
),
incoming AS (
    SELECT market_id, date AS weather_date, response_id,
        struct_pack(*COLUMNS('_(c|s|mm|hours|kmh|deg)$')) AS measures
    FROM downloaded_weather
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market_id, date ORDER BY fetched_at DESC, response_id DESC, position DESC
    ) = 1
)
SELECT market_id, weather_date, unnest(coalesce(i.measures, s.measures)), response_id,
    CASE WHEN s.measures IS NULL THEN 'inserted'
         WHEN i.measures IS NULL THEN 'kept'
         WHEN s.measures IS NOT DISTINCT FROM i.measures THEN 'unchanged'
         ELSE 'updated' END AS action
FROM stored s
FULL JOIN incoming i USING (market_id, weather_date)
