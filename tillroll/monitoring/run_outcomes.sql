-- uses: stream_run_status
SELECT run_id, state, finished_at, poll_count,
       (
           SELECT count(DISTINCT poll_id) FROM run_polls poll
           WHERE poll.run_id = run.run_id AND poll.state IS NULL
       ) AS failed_polls,
       upload_id,
       (epoch_us(finished_at) - epoch_us(run_started_at)) / 1e6 AS run_seconds
FROM stream_run_status run
LEFT JOIN (SELECT DISTINCT ON (run_id) * FROM uploads ORDER BY upload_id) USING (run_id)
