-- uses: judged_rows, iqr_fences_exact
WITH steps(step_no, step) AS (
    VALUES (1, 'duplicate'), (2, 'null_measure'), (3, 'bad_measure'), (4, 'bad_date'),
           (5, 'ship_before_order'), (6, 'clip')
), fates AS (
    SELECT coalesce(step_no, 7) AS removed_at
    FROM judged_rows
    LEFT JOIN steps ON step = if(copy_no > 1, 'duplicate', reject_reason)
)
SELECT step_no, step,
       (SELECT count(*) FROM fates WHERE removed_at >= step_no) AS rows_in,
       (SELECT count(*) FROM fates WHERE removed_at = step_no) AS rows_removed,
       (SELECT count(*) FROM fates WHERE removed_at > step_no) AS rows_out,
       if(step = 'clip', (SELECT sum(clipped_low + clipped_high) FROM iqr_fences_exact), 0)::BIGINT
           AS values_clipped
FROM steps
