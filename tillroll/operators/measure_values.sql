-- uses: clean_order_lines
-- One row per clean line and clipped measure.
SELECT upload_id, record_no, landed_at, order_id, sub_category, measure, value
FROM clean_order_lines
UNPIVOT (value FOR measure IN (sales, profit, quantity))
