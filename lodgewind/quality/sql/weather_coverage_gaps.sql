WITH wanted AS (
    SELECT market_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
    FROM markets
),
lacking AS (
    SELECT *, date - (row_number() OVER (PARTITION BY market_id ORDER BY date))::INT AS run
    FROM wanted ANTI JOIN weather_raw USING (market_id, date)
)
SELECT market_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS days
FROM lacking
GROUP BY market_id, run
