WITH dates AS (
    SELECT upload_id, record_no,
           [
               CASE WHEN text LIKE '%0000' THEN NULL
                    WHEN regexp_full_match(text, '\d\d-\d\d-\d{4}')
                    THEN try_strptime(text, '%m-%d-%Y')::DATE
                    WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
                    THEN try_strptime(text, '%m/%d/%Y')::DATE END
               FOR text IN [order_date, ship_date]
           ] AS parsed
    FROM raw_order_lines
)
SELECT upload_id, record_no, parsed[1] AS order_date, parsed[2] AS ship_date,
       CASE WHEN list_count(parsed) < 2 THEN 'bad_date'
            WHEN parsed[2] < parsed[1] THEN 'ship_before_order'
            ELSE 'ok' END AS status
FROM dates
