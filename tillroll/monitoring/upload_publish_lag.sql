-- uses: run_outcomes
WITH successes AS (
    SELECT DISTINCT ON (run_started_at) run_started_at, run_id, finished_at
    FROM uploads
    JOIN run_outcomes USING (run_id)
    WHERE state = 'SUCCEEDED' AND run_started_at IS NOT NULL
    ORDER BY uploads.upload_id
)
SELECT upload.upload_id, upload.landed_at > upload.run_started_at AS missed_own_run,
       run.run_id AS publishing_run_id, run.finished_at AS published_at,
       (epoch_us(run.finished_at) - epoch_us(upload.landed_at)) / 1e6 AS lag_seconds
FROM uploads upload
ASOF LEFT JOIN successes run ON upload.landed_at <= run.run_started_at
WHERE upload.landed_at IS NOT NULL
