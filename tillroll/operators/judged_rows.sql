-- uses: parse_measures, parse_mixed_dates
-- Every raw row, typed, with its reject reason and its place among the copies of its line.
WITH numbered AS (
    SELECT *,
           row_number() OVER (copies ORDER BY landed_at, upload_id, record_no) AS copy_no,
           count(*) OVER copies AS copy_count,
           count(DISTINCT upload_id) OVER copies AS upload_count
    FROM raw_order_lines
    WINDOW copies AS (
        PARTITION BY row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
                     segment, country, city, state, postal_code, region, product_id, category,
                     sub_category, product_name, sales, quantity, discount, profit
    )
), unspelled AS (
    SELECT upload_id, record_no, landed_at,
           list_filter(
               [COLUMNS(* EXCLUDE (
                   upload_id, record_no, landed_at, copy_no, copy_count, upload_count
               ))],
               lambda text: text NOT IN ('', 'NULL', 'null', 'N/A', 'n/a', 'NA', 'na', 'NaN', 'nan')
           )[1] AS '\0',
           copy_no, copy_count, upload_count
    FROM numbered
)
SELECT r.* REPLACE (
           d.order_date AS order_date, d.ship_date AS ship_date,
           m.sales AS sales, m.quantity AS quantity, m.discount AS discount, m.profit AS profit
       ),
       coalesce(nullif(m.status, 'ok'), nullif(d.status, 'ok')) AS reject_reason
FROM unspelled r
JOIN parse_measures m USING (upload_id, record_no)
JOIN parse_mixed_dates d USING (upload_id, record_no)
