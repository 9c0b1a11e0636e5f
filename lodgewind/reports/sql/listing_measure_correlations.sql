WITH measures AS (
    SELECT listing_id, snapshot_date,
        COLUMNS('^(price|accommodates|availability_365|number_of_reviews|.*_l365d)$')::DOUBLE,
        COLUMNS('^review_scores_')
    FROM facts
),
cells AS (
    FROM measures
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (listing_id, snapshot_date))))
)
SELECT a.snapshot_date, a.measure AS measure_a, b.measure AS measure_b,
    count(a.value + b.value) AS pairs,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
          AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
         THEN corr(a.value, b.value) END AS r
FROM cells a
JOIN cells b USING (listing_id, snapshot_date)
WHERE a.measure < b.measure
GROUP BY a.snapshot_date, a.measure, b.measure
