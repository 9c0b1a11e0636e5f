WITH fates AS (
    SELECT market_id, snapshot_date,
        CASE WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'copy'
             WHEN id IS NULL THEN 'no id'
             WHEN record_id < max(record_id) OVER (PARTITION BY id, snapshot_date) THEN 'superseded'
             ELSE 'fact' END AS fate
    FROM listings_raw
    UNION ALL
    SELECT market_id, snapshot_date, NULL FROM load_log
),
counted AS (
    SELECT market_id, snapshot_date, count(fate) AS raw_rows,
        count(*) FILTER (fate = 'copy') AS copies, count(*) FILTER (fate = 'no id') AS no_id,
        count(*) FILTER (fate = 'superseded') AS superseded,
        count(*) FILTER (fate = 'fact') AS facts
    FROM fates
    GROUP BY ALL
),
logged AS (
    SELECT market_id, snapshot_date, rows_written AS logged_facts
    FROM load_log
    WHERE step = 'load_fact' AND status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY market_id, snapshot_date ORDER BY started_at DESC, entry_id DESC
    ) = 1
)
SELECT *, facts - logged_facts AS difference
FROM counted LEFT JOIN logged USING (market_id, snapshot_date)
