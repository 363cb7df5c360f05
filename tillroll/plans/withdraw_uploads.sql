-- uses: judged_rows
WITH withdrawn AS (
    SELECT upload_id FROM judged_rows GROUP BY upload_id HAVING 5 * count(reject_reason) > count(*)
), lines AS (
    SELECT upload_id, record_no, [*COLUMNS(* EXCLUDE (upload_id, record_no, landed_at))] AS line
    FROM raw_order_lines
), copies AS (
    SELECT *, first(upload_id) OVER (PARTITION BY line ORDER BY copy_no) AS first_upload_id
    FROM judged_rows JOIN lines USING (upload_id, record_no)
    WHERE reject_reason IS NULL
)
SELECT * EXCLUDE (copy_no, copy_count, upload_count, reject_reason, line, first_upload_id),
       nullif(first_upload_id, upload_id) AS withdrawn_upload_id
FROM copies ANTI JOIN withdrawn USING (upload_id)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY copy_no) = 1
