WITH seen AS (SELECT last_scraped AS day FROM staged UNION ALL SELECT date FROM weather_raw),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS full_date FROM seen
)
SELECT full_date, day(full_date)::INT AS day, month(full_date)::INT AS month,
    monthname(full_date) AS month_name, quarter(full_date)::INT AS quarter,
    year(full_date)::INT AS year,
    CASE WHEN month(full_date) IN (12, 1, 2) THEN 'Summer'
         WHEN month(full_date) IN (3, 4, 5) THEN 'Autumn'
         WHEN month(full_date) IN (6, 7, 8) THEN 'Winter'
         ELSE 'Spring' END AS season
FROM days
