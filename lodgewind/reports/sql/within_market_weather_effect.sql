WITH paired AS (
    SELECT measure, market_id, x + 0 * rating AS x, rating + 0 * x AS y FROM scrape_weather
),
centred AS (
    SELECT *, x - avg(x) OVER market AS dx, y - avg(y) OVER market AS dy,
        x > min(x) OVER market AS x_varies, y > min(y) OVER market AS y_varies
    FROM paired
    WINDOW market AS (PARTITION BY measure, market_id)
)
SELECT measure, count(x) AS pairs, count(DISTINCT market_id) FILTER (x IS NOT NULL) AS markets,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pooled_r,
    CASE WHEN bool_or(x_varies) AND bool_or(y_varies) THEN corr(dx, dy) END AS within_r,
    CASE WHEN bool_or(x_varies) AND bool_or(y_varies) THEN regr_slope(dy, dx) END AS within_slope
FROM centred
GROUP BY measure
