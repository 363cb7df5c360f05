-- uses: judged_rows
WITH iso AS (
    SELECT upload_id, record_no,
           [
               CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text NOT LIKE '0000%'
                    THEN try_strptime(text, '%Y-%m-%d')::DATE END
               FOR text IN [order_date, ship_date]
           ] AS days
    FROM raw_order_lines
), retried AS (
    SELECT judged.* EXCLUDE (copy_no, copy_count, upload_count, reject_reason) REPLACE (
               coalesce(order_date, days[1]) AS order_date,
               coalesce(ship_date, days[2]) AS ship_date
           )
    FROM judged_rows judged
    JOIN iso USING (upload_id, record_no)
    WHERE copy_no = 1 AND reject_reason = 'bad_date'
)
SELECT * FROM retried WHERE ship_date >= order_date
