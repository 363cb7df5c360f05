WITH polls AS (
    SELECT DISTINCT *, state IN ('SUCCEEDED', 'FAILED', 'ERROR', 'TIMEOUT', 'STOPPED') AS is_final
    FROM run_polls
    WHERE run_id IS NOT NULL
)
SELECT run_id,
       coalesce(
           first(state ORDER BY polled_at, poll_id) FILTER (is_final),
           last(state ORDER BY polled_at, poll_id) FILTER (state IS NOT NULL)
       ) AS state,
       min(polled_at) FILTER (is_final) AS finished_at,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at, count(*) AS poll_count
FROM polls
GROUP BY run_id
