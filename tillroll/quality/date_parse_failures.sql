-- uses: quarantine_rejected_lines, parse_mixed_dates
WITH dates AS (
    SELECT unnest(['order_date', 'ship_date']) AS field_name,
           unnest([raw.order_date, raw.ship_date]) AS written,
           unnest([parsed.order_date, parsed.ship_date]) AS day
    FROM quarantine_rejected_lines raw
    JOIN parse_mixed_dates parsed USING (upload_id, record_no)
    WHERE reject_reason = 'bad_date'
), failures AS (
    SELECT field_name,
           CASE WHEN written NOT IN ('', 'NULL', 'null', 'N/A', 'n/a', 'NA', 'na', 'NaN', 'nan')
                THEN written END AS text
    FROM dates
    WHERE day IS NULL
)
SELECT field_name,
       regexp_replace(regexp_replace(coalesce(text, ''), '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g')
           AS shape,
       count(*) AS failure_count, min(text) AS example
FROM failures
GROUP BY ALL
