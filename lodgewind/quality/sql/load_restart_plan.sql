WITH expected AS (
    SELECT *, unnest(range(7, 0, -1))::INT AS steps_left,
        unnest([
            'ingest_weather', 'ingest_listings', 'stage_listings', 'load_dimensions', 'load_fact',
            'check_keys', 'publish'
        ]) AS step
    FROM (SELECT DISTINCT run_id, market_id, snapshot_date FROM load_log)
),
tried AS (
    SELECT *, count(*) OVER same_step AS attempts
    FROM (SELECT DISTINCT * FROM load_log)
    WINDOW same_step AS (PARTITION BY run_id, market_id, snapshot_date, step)
    QUALIFY row_number() OVER (same_step ORDER BY started_at DESC, entry_id DESC) = 1
)
SELECT run_id, market_id, snapshot_date, step AS restart_step, steps_left,
    coalesce(attempts, 0) AS attempts, status AS last_status, message AS last_message
FROM expected LEFT JOIN tried USING (run_id, market_id, snapshot_date, step)
WHERE status IS DISTINCT FROM 'ok'
QUALIFY steps_left = max(steps_left) OVER (PARTITION BY run_id, market_id, snapshot_date)
