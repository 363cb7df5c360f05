-- uses: judged_rows
SELECT landed_at::DATE AS landed_date, count(*) AS line_count,
       count(*) FILTER (reject_reason = 'null_measure') AS null_measure_lines,
       count(*) FILTER (reject_reason = 'bad_measure') AS bad_measure_lines,
       count(*) FILTER (reject_reason = 'bad_date') AS bad_date_lines,
       count(*) FILTER (reject_reason = 'ship_before_order') AS ship_before_order_lines,
       count(*) FILTER (reject_reason IS NULL) AS accepted_lines,
       count(reject_reason) / count(*) AS reject_rate
FROM judged_rows
GROUP BY landed_date
