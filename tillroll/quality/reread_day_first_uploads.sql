-- uses: judged_rows, day_first_date_audit
WITH copies AS (
    SELECT raw.*, [*COLUMNS(* EXCLUDE (upload_id, record_no, landed_at))] AS line
    FROM raw_order_lines raw
    WHERE upload_id IN (
        SELECT upload_id FROM day_first_date_audit
        WHERE day_first_only + 1 >= 3 * (month_first_only + 1)
    )
), swapped AS (
    SELECT upload_id, record_no,
           [
               CASE WHEN regexp_full_match(text, '\d\d-\d\d-\d{4}') AND text NOT LIKE '%0000'
                    THEN try_strptime(text, '%d-%m-%Y')::DATE END
               FOR text IN [order_date, ship_date]
           ] AS days
    FROM copies
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY landed_at, upload_id, record_no) = 1
), reread AS (
    SELECT usual.* EXCLUDE (copy_no, copy_count, upload_count, reject_reason) REPLACE (
               coalesce(days[1], usual.order_date) AS order_date,
               coalesce(days[2], usual.ship_date) AS ship_date
           ),
           CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
                WHEN days[1] != usual.order_date OR days[2] != usual.ship_date THEN 'misdated'
                ELSE 'same' END AS usual_outcome
    FROM judged_rows usual
    JOIN swapped USING (upload_id, record_no)
    WHERE list_count([sales, quantity, discount, profit]) = 4
)
SELECT * FROM reread WHERE ship_date >= order_date
