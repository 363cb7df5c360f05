-- uses: judged_rows
SELECT upload_id, object_key,
       count(record_no) AS line_count,
       count(*) FILTER (copy_no > 1) AS duplicate_lines,
       count(*) FILTER (copy_no = 1 AND reject_reason = 'null_measure') AS null_measure_lines,
       count(*) FILTER (copy_no = 1 AND reject_reason = 'bad_measure') AS bad_measure_lines,
       count(*) FILTER (copy_no = 1 AND reject_reason = 'bad_date') AS bad_date_lines,
       count(*) FILTER (copy_no = 1 AND reject_reason = 'ship_before_order')
           AS ship_before_order_lines,
       count(*) FILTER (copy_no = 1 AND reject_reason IS NULL) AS accepted_lines,
       accepted_lines / nullif(line_count, 0) AS accepted_share
FROM uploads
FULL JOIN judged_rows USING (upload_id)
GROUP BY upload_id, object_key
