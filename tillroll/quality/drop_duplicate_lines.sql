SELECT * EXCLUDE (upload_id, record_no, landed_at), count(*) AS copy_count
FROM raw_order_lines
GROUP BY ALL
