-- uses: run_outcomes
WITH successes AS (
    SELECT uploads.upload_id, run_id, run_started_at, finished_at
    FROM uploads
    JOIN run_outcomes USING (run_id)
    WHERE state = 'SUCCEEDED' AND run_started_at IS NOT NULL
), compared AS (
    SELECT *, min({'finished_at': finished_at, 'run_id': run_id}) OVER started_later AS rival
    FROM successes
    WINDOW started_later AS (
        ORDER BY run_started_at RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
)
SELECT * EXCLUDE (rival),
       coalesce(rival.finished_at < finished_at, false) AS is_stale,
       CASE WHEN is_stale THEN rival.run_id END AS overtaken_by
FROM compared
