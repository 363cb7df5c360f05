WITH numbers AS (
    SELECT upload_id, record_no,
           list_bool_or([
               text IS NULL OR text IN ('', 'NULL', 'null', 'N/A', 'n/a', 'NA', 'na', 'NaN', 'nan')
               FOR text IN [sales, quantity, discount, profit]
           ]) AS any_missing,
           [
               try_cast(
                   regexp_extract(text, '^[\x00- ]*([+-]?(?i:inf|infinity))[\x00- ]*$', 1)
                   || regexp_extract(
                       text, '^[\x00- ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[dDfF]?[\x00- ]*$', 1
                   ) AS DOUBLE
               ) + 0
               FOR text IN [sales, quantity, discount, profit]
           ] AS parsed
    FROM raw_order_lines
)
SELECT upload_id, record_no,
       parsed[1] AS sales, parsed[2] AS quantity, parsed[3] AS discount, parsed[4] AS profit,
       CASE WHEN any_missing THEN 'null_measure'
            WHEN list_count(parsed) < 4 THEN 'bad_measure'
            ELSE 'ok' END AS status
FROM numbers
