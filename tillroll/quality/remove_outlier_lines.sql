-- uses: clean_order_lines, clipped_value_audit
SELECT *
FROM clean_order_lines
ANTI JOIN clipped_value_audit USING (upload_id, record_no)
