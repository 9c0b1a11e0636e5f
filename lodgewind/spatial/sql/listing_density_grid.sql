WITH zoomed AS (
    SELECT *, unnest([1, 2, 3]) AS zoom, unnest([10, 100, 1000]) AS per_degree
    FROM facts
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT snapshot_date, zoom, floor(latitude * per_degree)::INT AS cell_y,
    floor(longitude * per_degree)::INT AS cell_x, count(*) AS listings,
    count(DISTINCT host_id) AS hosts, avg(price) AS mean_price, avg(rating) AS mean_rating
FROM zoomed
GROUP BY ALL
