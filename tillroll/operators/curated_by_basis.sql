-- uses: clean_order_lines, measure_values, fences_by_basis
-- Every clean line with its origin, curated once with the fences of each basis.
WITH clipped_values AS (
    SELECT basis, upload_id, record_no, measure,
           greatest(lower_fence, least(upper_fence, value)) AS value
    FROM (SELECT *, unnest(['all', 'baseline']) AS basis FROM measure_values)
    LEFT JOIN fences_by_basis USING (basis, measure)
), clipped_measures AS (
    PIVOT clipped_values ON measure IN ('sales', 'profit', 'quantity') USING first(value)
), clipped AS (
    SELECT basis, line.* REPLACE (
               m.sales AS sales, m.profit AS profit, try_cast(trunc(m.quantity) AS INT) AS quantity
           )
    FROM clean_order_lines line
    JOIN clipped_measures m USING (upload_id, record_no)
), with_ratios AS (
    SELECT *, [
               coalesce(
                   round(try_cast(ratio::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, ratio
               )
               FOR ratio IN [
                   profit / nullif(sales, 0) * 100,
                   sales / nullif(quantity, 0),
                   profit / nullif(quantity, 0)
               ]
           ] AS ratios
    FROM clipped
)
SELECT * EXCLUDE (ratios),
       year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month,
       quarter(order_date)::INT AS order_quarter,
       dayname(order_date) AS order_dayofweek,
       (ship_date - order_date)::INT AS delivery_days,
       ratios[1] AS profit_margin_pct,
       CASE WHEN sales < 100 THEN 'Low' WHEN sales < 500 THEN 'Medium' ELSE 'High' END
           AS revenue_band,
       profit < 0 AS is_loss,
       CASE WHEN discount = 0 THEN 'None' WHEN discount <= 0.2 THEN 'Low' ELSE 'High' END
           AS discount_band,
       ratios[2] AS revenue_per_unit,
       ratios[3] AS profit_per_unit
FROM with_ratios
