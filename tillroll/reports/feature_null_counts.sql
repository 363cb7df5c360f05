-- uses: curate_order_lines
SELECT count(*) AS total_rows,
       count(*) - count(delivery_days) AS delivery_days_nulls,
       count(*) - count(profit_margin_pct) AS profit_margin_pct_nulls,
       count(*) - count(revenue_band) AS revenue_band_nulls,
       count(*) - count(discount_band) AS discount_band_nulls,
       count(*) - count(revenue_per_unit) AS revenue_per_unit_nulls,
       count(*) - count(profit_per_unit) AS profit_per_unit_nulls
FROM curate_order_lines
