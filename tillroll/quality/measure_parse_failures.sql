-- uses: quarantine_rejected_lines, parse_measures
WITH measures AS (
    SELECT unnest(['sales', 'quantity', 'discount', 'profit']) AS field_name,
           unnest([raw.sales, raw.quantity, raw.discount, raw.profit]) AS text,
           unnest([parsed.sales, parsed.quantity, parsed.discount, parsed.profit]) AS number
    FROM quarantine_rejected_lines raw
    JOIN parse_measures parsed USING (upload_id, record_no)
    WHERE reject_reason = 'bad_measure'
)
SELECT field_name,
       regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS failure_count, min(text) AS example
FROM measures
WHERE number IS NULL
GROUP BY ALL
