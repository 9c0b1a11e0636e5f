WITH listings AS (
    SELECT *, CASE WHEN price > 0 THEN ln(price::DOUBLE) END AS log_price FROM newest
), gaps AS (
    SELECT market_id, name,
        rating - avg(rating) OVER (PARTITION BY market_id) AS gap,
        log_price - avg(log_price) OVER (PARTITION BY market_id) AS log_ratio
    FROM listings
)
SELECT word, count(*) AS listings, count(DISTINCT market_id) AS markets, count(gap) AS rated,
    count(log_ratio) AS priced, if(abs(avg(gap)) <= 1e-9, 0, avg(gap)) AS rating_gap,
    exp(avg(log_ratio)) AS price_ratio
FROM (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(name), '[\pL\pM\p{Nd}]+'))) AS word
    FROM gaps
)
GROUP BY word
