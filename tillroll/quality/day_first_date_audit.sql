-- uses: parse_mixed_dates
WITH dates AS (
    SELECT upload_id, record_no, unnest([-1, 1]) AS sign,
           unnest([raw.order_date, raw.ship_date]) AS text,
           unnest([parsed.order_date, parsed.ship_date]) AS usual
    FROM raw_order_lines raw
    JOIN parse_mixed_dates parsed USING (upload_id, record_no)
), readings AS (
    SELECT *, regexp_full_match(text, '\d\d-\d\d-\d{4}') AND text NOT LIKE '%0000' AS dashed,
           CASE WHEN dashed THEN try_strptime(text, '%d-%m-%Y')::DATE END AS swapped
    FROM dates
), lines AS (
    SELECT upload_id,
           count(*) FILTER (dashed AND usual IS NOT NULL AND swapped IS NULL) AS month_first,
           count(*) FILTER (usual IS NULL AND swapped IS NOT NULL) AS day_first,
           count(*) FILTER (usual != swapped) AS ambiguous,
           count(usual) = 2 AND sum(sign * epoch(usual)) < 0 AS inverted,
           count(coalesce(swapped, usual)) = 2 AND sum(sign * epoch(coalesce(swapped, usual))) < 0
               AS inverted_if_swapped
    FROM readings
    GROUP BY upload_id, record_no
)
SELECT upload_id,
       sum(month_first)::BIGINT AS month_first_only,
       sum(day_first)::BIGINT AS day_first_only,
       sum(ambiguous)::BIGINT AS ambiguous_values,
       count(*) FILTER (inverted) AS inverted_lines,
       count(*) FILTER (inverted_if_swapped) AS inverted_if_day_first,
       day_first_only > month_first_only AS looks_day_first
FROM lines
GROUP BY upload_id
