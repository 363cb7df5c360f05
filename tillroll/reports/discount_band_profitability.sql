-- uses: curate_order_lines
SELECT sub_category, discount_band,
       count(*) AS line_count, count(*) FILTER (is_loss) AS loss_lines,
       loss_lines / line_count AS loss_rate,
       sum(sales) AS sales, sum(profit) AS profit,
       coalesce(sum(profit) FILTER (is_loss), 0) AS loss_amount,
       avg(profit_margin_pct) AS avg_margin_pct
FROM curate_order_lines
GROUP BY sub_category, discount_band
