-- uses: judged_rows
WITH formatted AS (
    SELECT upload_id, record_no,
           [
               CASE WHEN regexp_full_match(signed, '-?[$£€]?([1-9]\d{0,2}([, ]\d{3})+|\d+)(\.\d+)?')
                    THEN translate(signed, '$£€, ', '')::DOUBLE + 0 END
               FOR signed IN [
                   regexp_replace(text, '^\((.*)\)$', '-\1') FOR text IN [sales, quantity, profit]
               ]
           ] AS amounts,
           CASE WHEN regexp_full_match(discount, '-?\d+(\.\d+)?%')
                THEN rtrim(discount, '%')::DOUBLE / 100 + 0 END AS fraction
    FROM raw_order_lines
), retried AS (
    SELECT judged.* EXCLUDE (copy_no, copy_count, upload_count, reject_reason) REPLACE (
               coalesce(sales, amounts[1]) AS sales, coalesce(quantity, amounts[2]) AS quantity,
               coalesce(discount, fraction) AS discount, coalesce(profit, amounts[3]) AS profit
           )
    FROM judged_rows judged
    JOIN formatted USING (upload_id, record_no)
    WHERE copy_no = 1 AND reject_reason = 'bad_measure'
)
SELECT * FROM retried
WHERE list_count([sales, quantity, discount, profit]) = 4 AND ship_date >= order_date
