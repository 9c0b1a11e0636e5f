WITH paired AS (SELECT measure, x + 0 * rating AS x, rating + 0 * x AS y FROM scrape_weather),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY measure ORDER BY x NULLS LAST)
        + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY measure ORDER BY y NULLS LAST)
        + (count(*) OVER (PARTITION BY measure, y) - 1) / 2 AS rank_y
    FROM paired
)
SELECT measure, count(x) AS pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
         THEN corr(rank_x, rank_y) FILTER (x IS NOT NULL) END AS rho
FROM ranked
GROUP BY measure
