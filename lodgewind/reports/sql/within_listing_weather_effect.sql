WITH remainders AS (
    SELECT measure, listing_id, x - avg(x) OVER own AS dx, rating - avg(rating) OVER own AS dy,
        min(x) OVER own < max(x) OVER own AS x_varies,
        min(rating) OVER own < max(rating) OVER own AS y_varies
    FROM scrape_weather
    WHERE x IS NOT NULL AND rating IS NOT NULL
    WINDOW own AS (PARTITION BY measure, listing_id)
    QUALIFY count(*) OVER own > 1
)
SELECT measure, count(dx) AS pairs, count(DISTINCT listing_id) AS listings,
    CASE WHEN bool_or(x_varies) AND bool_or(y_varies) THEN corr(dy, dx) END AS within_r,
    CASE WHEN bool_or(x_varies) AND bool_or(y_varies) THEN regr_slope(dy, dx) END AS within_slope
FROM (SELECT DISTINCT measure FROM scrape_weather) LEFT JOIN remainders USING (measure)
GROUP BY measure
