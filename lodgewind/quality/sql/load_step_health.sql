WITH entries AS (
    SELECT DISTINCT *,
        CASE WHEN status = 'ok' AND ended_at >= started_at
             THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS duration
    FROM load_log
)
SELECT snapshot_date, step, count(*) AS attempts, count(*) FILTER (status = 'ok') AS succeeded,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status NOT IN ('ok', 'failed')) AS unfinished,
    count(*) - count(DISTINCT run_id) AS retries,
    (sum(rows_written) FILTER (status = 'ok'))::BIGINT AS rows_written,
    quantile_cont(duration, 0.5) AS median_seconds, quantile_cont(duration, 0.95) AS p95_seconds
FROM entries
GROUP BY snapshot_date, step
