-- uses: judged_rows
SELECT * EXCLUDE (copy_no, copy_count, upload_count, reject_reason)
FROM judged_rows
WHERE copy_no = 1 AND reject_reason IS NULL
