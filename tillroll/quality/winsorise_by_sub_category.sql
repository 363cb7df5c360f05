-- uses: measure_values
WITH fenced AS (
    SELECT *,
           quantile_disc(value, 0.25) OVER peers AS q1,
           quantile_disc(value, 0.75) OVER peers AS q3,
           CASE WHEN isfinite(q1) AND isfinite(q3) THEN 1.5 * (q3 - q1) END AS reach,
           greatest(q1 - reach, least(q3 + reach, value)) AS clipped
    FROM measure_values
    WINDOW peers AS (PARTITION BY sub_category, measure)
)
SELECT upload_id, record_no, sub_category,
       max(clipped) FILTER (measure = 'sales') AS sales,
       max(clipped) FILTER (measure = 'profit') AS profit,
       try_cast(trunc(max(clipped) FILTER (measure = 'quantity')) AS INT) AS quantity,
       bool_or(clipped != value) AS was_clipped
FROM fenced
GROUP BY ALL
