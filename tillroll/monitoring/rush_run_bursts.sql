WITH ends AS (
    SELECT DISTINCT ON (run_id) run_id, state, polled_at AS finished FROM rush_polls
    WHERE state IN ('SUCCEEDED', 'FAILED', 'ERROR', 'TIMEOUT', 'STOPPED')
    ORDER BY polled_at, poll_id
), starts AS (
    SELECT run_id, min(run_started_at) AS started FROM rush_uploads GROUP BY run_id
), runs AS (
    SELECT *, coalesce(started > max(finished) OVER earlier, true) AS begins
    FROM starts JOIN ends USING (run_id)
    WHERE started <= finished
    WINDOW earlier AS (ORDER BY started, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (ORDER BY started, run_id) AS burst_no,
           (SELECT count(*) FROM runs WHERE run.started BETWEEN started AND finished) AS running
    FROM runs run
)
SELECT burst_no, min(started) AS started_at, max(finished) AS finished_at, count(*) AS run_count,
       max(running) AS peak_runs, sum(epoch_us(finished) - epoch_us(started)) / 1e6 AS run_seconds,
       coalesce(
           last(started ORDER BY finished, started) FILTER (state = 'SUCCEEDED')
           < max(started) FILTER (state = 'SUCCEEDED'), false
       ) AS ends_stale
FROM numbered
GROUP BY burst_no
