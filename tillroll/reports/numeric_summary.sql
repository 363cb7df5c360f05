-- uses: curate_order_lines
WITH measures(measure) AS (
    VALUES ('sales'), ('profit'), ('quantity'), ('discount'), ('delivery_days'),
           ('profit_margin_pct')
), cells AS (
    SELECT measure, value::DOUBLE AS value
    FROM curate_order_lines
    UNPIVOT (
        value FOR measure IN (sales, profit, quantity, discount, delivery_days, profit_margin_pct)
    )
)
SELECT measure, count(value) AS value_count, avg(value) AS mean_value,
       CASE WHEN count(value) > 1 AND NOT bool_and(isfinite(value)) THEN 'NaN'::DOUBLE
            ELSE stddev_samp(value) FILTER (isfinite(value)) END AS stddev_value,
       min(value) AS min_value, max(value) AS max_value
FROM measures
LEFT JOIN cells USING (measure)
GROUP BY measure
