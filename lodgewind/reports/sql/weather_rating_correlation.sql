WITH cells AS (
    FROM scrape_weather UNPIVOT INCLUDE NULLS (y FOR score IN (COLUMNS('^review_scores_')))
),
grouped AS (
    SELECT market_id, measure, score, count(x + y) AS pairs,
        count(DISTINCT (market_id, last_scraped)) FILTER (x + y IS NOT NULL) AS weather_days,
        CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
              AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 THEN corr(x, y) END AS r
    FROM cells
    GROUP BY GROUPING SETS ((market_id, measure, score), (measure, score))
)
SELECT * REPLACE (if(abs(r) <= 1e-9, 0, r) AS r) FROM grouped
