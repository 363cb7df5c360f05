-- uses: clean_order_lines
SELECT *, count(*) OVER versions AS version_count
FROM clean_order_lines
WHERE order_id IS NOT NULL AND row_id IS NOT NULL
WINDOW versions AS (PARTITION BY order_id, row_id)
QUALIFY row_number() OVER (versions ORDER BY landed_at DESC, upload_id DESC, record_no DESC) = 1
