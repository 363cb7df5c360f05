-- uses: judged_rows
SELECT year(landed_at)::INT AS batch_year,
       count(*) AS lines_read,
       count(reject_reason) AS lines_rejected,
       count(*) FILTER (reject_reason IS NULL AND copy_no > 1) AS lines_known,
       count(*) FILTER (reject_reason IS NULL AND copy_no = 1) AS lines_added,
       (sum(lines_added) OVER (ORDER BY batch_year))::BIGINT AS lines_stored
FROM judged_rows
GROUP BY batch_year
