-- uses: judged_rows
SELECT raw.*, judged.reject_reason
FROM raw_order_lines raw
JOIN judged_rows judged USING (upload_id, record_no)
WHERE judged.copy_no = 1 AND judged.reject_reason IS NOT NULL
