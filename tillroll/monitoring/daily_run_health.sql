-- uses: run_outcomes
WITH runs AS (
    SELECT uploads.*, state,
           if(state = 'SUCCEEDED', (epoch_us(finished_at) - epoch_us(run_started_at)) / 1e6, NULL)
               AS success_seconds
    FROM uploads
    LEFT JOIN run_outcomes USING (run_id)
    WHERE run_id IS NOT NULL AND run_started_at IS NOT NULL
)
SELECT run_started_at::DATE AS run_date, count(*) AS run_count,
       count(*) FILTER (state = 'SUCCEEDED') AS succeeded_runs,
       count(*) FILTER (state IN ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPED')) AS failed_runs,
       run_count - succeeded_runs - failed_runs AS unknown_runs,
       count(*) - count(landed_at) AS runs_without_file,
       coalesce(sum(size_bytes), 0)::BIGINT AS bytes_uploaded,
       avg(success_seconds) AS avg_success_seconds, max(success_seconds) AS max_success_seconds
FROM runs
GROUP BY run_date
