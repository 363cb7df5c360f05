-- uses: judged_rows
WITH requests AS (
    SELECT upload_id,
           epoch_ms(regexp_extract(object_key, '\d+')::BIGINT) AS requested_at,
           substr(object_key, strpos(object_key, '_') + 1) AS file_name
    FROM uploads
    WHERE regexp_matches(object_key, '^uploads/\d{1,13}_')
)
SELECT upload_id, record_no, order_id, row_id, copy_count, upload_count, requested_at, file_name
FROM judged_rows
LEFT JOIN requests USING (upload_id)
WHERE copy_no = 1 AND reject_reason IS NULL
