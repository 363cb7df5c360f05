WITH cells AS (
    SELECT field_name, text, upload_id IS NOT NULL AS is_row,
           CASE WHEN text NOT IN ('', 'NULL', 'null', 'N/A', 'n/a', 'NA', 'na', 'NaN', 'nan')
                THEN text END AS value
    -- The added row of nulls names every field even when the table is empty.
    FROM (FROM raw_order_lines UNION ALL BY NAME SELECT NULL AS upload_id)
    UNPIVOT INCLUDE NULLS (
        text FOR field_name IN (COLUMNS(* EXCLUDE (upload_id, record_no, landed_at)))
    )
)
SELECT field_name,
       count(*) FILTER (is_row AND text IS NULL) AS null_count,
       count(text) - count(value) AS sentinel_count,
       count(value) AS value_count,
       count(DISTINCT value) AS distinct_values,
       count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
       max(length(value))::INT AS max_length
FROM cells
GROUP BY field_name
