SELECT upload_id, object_key,
       row_number() OVER copies AS copy_no,
       first(upload_id) OVER copies AS first_upload_id,
       (epoch_us(landed_at) - epoch_us(first(landed_at) OVER copies)) / 1e6 AS gap_seconds
FROM csv_files
WINDOW copies AS (PARTITION BY content ORDER BY landed_at, upload_id)
QUALIFY copy_no > 1
